WITH $readings
SELECT db, count(*) AS samples, count(*) FILTER (behind > 60) AS late_rows,
    count(*) FILTER (behind > 86400) AS day_late_rows, max(behind) AS max_lag_seconds
FROM (SELECT db, max(tick) OVER (ORDER BY id) - tick AS behind FROM readings WHERE tick IS NOT NULL)
GROUP BY db
