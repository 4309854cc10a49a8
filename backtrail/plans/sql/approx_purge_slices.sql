WITH $readings,
size AS (SELECT count(*) AS range_rows FROM id_range)
SELECT slice_no::INTEGER AS slice_no, id AS upper_id, range_rows
FROM size, range(1, 17) slices(slice_no), id_range
WHERE place = (slice_no * range_rows + 15) // 16
