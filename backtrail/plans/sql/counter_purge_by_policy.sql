WITH $readings, $targets,
judged AS (
    SELECT db, tick, greatest(coalesce(retention_days, 16), 16) AS days,
        (tick <= epoch($now) - days::BIGINT * 86400) IS TRUE AS expired
    FROM readings LEFT JOIN targets USING (db)
)
SELECT db, days AS retention_days, count(*) FILTER (expired) AS rows_deleted,
    count(*) FILTER (NOT expired) AS rows_left, min(tick) FILTER (NOT expired) AS oldest_tick_left
FROM judged GROUP BY ALL
