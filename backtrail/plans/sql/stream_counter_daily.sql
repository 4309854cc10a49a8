WITH $readings
SELECT sample_day, db, counter_name, count(*) AS samples, max(id) AS last_id,
    avg(finite_value) AS mean_value, max(finite_value) AS max_value
FROM readings WHERE tick IS NOT NULL GROUP BY ALL
