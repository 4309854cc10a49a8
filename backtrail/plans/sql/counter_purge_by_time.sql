WITH $readings
SELECT sample_day, count(*) FILTER (tick <= $last_expired_tick) AS rows_deleted,
    count(*) - rows_deleted AS rows_left,
    CASE WHEN rows_deleted = 0 THEN 'untouched' WHEN rows_left = 0 THEN 'dropped'
        ELSE 'rewritten' END AS outcome
FROM readings GROUP BY sample_day
