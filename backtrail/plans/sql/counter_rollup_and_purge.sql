WITH $readings,
first_call AS (
    FROM readings
    WHERE id <= (SELECT max(id) FROM readings WHERE tick <= epoch(TIMESTAMP '2024-01-09 12:00:00'))
    QUALIFY count(*) OVER () > 1
),
remaining AS (FROM readings ANTI JOIN first_call USING (id)),
second_call AS (
    FROM remaining WHERE id <= (SELECT max(id) FROM remaining WHERE tick <= $last_expired_tick)
    QUALIFY count(*) OVER () > 1
)
SELECT db, object_name, counter_name, sample_day, count(*) AS samples,
    min(finite_value) AS min_value, max(finite_value) AS max_value, avg(finite_value) AS mean_value
FROM (FROM first_call UNION ALL FROM second_call) GROUP BY ALL
