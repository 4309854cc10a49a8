WITH $readings
SELECT (place + 999) // 1000 AS batch_no, min(id) AS first_id, max(id) AS last_id,
    count(*) AS rows_deleted, max(place) AS records_deleted
FROM id_range GROUP BY 1
