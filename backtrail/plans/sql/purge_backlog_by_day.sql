WITH $readings,
ends AS (
    SELECT d.sample_day, count(*) AS expired_rows, max(id) AS end_id
    FROM (SELECT DISTINCT sample_day FROM readings) d JOIN readings r ON r.sample_day <= d.sample_day
    GROUP BY ALL
)
SELECT ends.*, count(*) AS range_rows, if(count(*) = 1, 0, (count(*) + 999) // 1000) AS batches
FROM ends JOIN counter_samples ON id <= end_id GROUP BY ALL
