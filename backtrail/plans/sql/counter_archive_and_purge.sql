WITH $readings
SELECT sample_day, count(*) AS rows_archived, min(id) AS first_id, max(id) AS last_id
FROM id_range GROUP BY ALL
