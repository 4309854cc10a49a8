WITH $readings,
counts AS (
    SELECT db, sample_day - DATE '2024-02-01' AS day, count(*) AS n FROM readings
    WHERE db IS NOT NULL AND day < 0 GROUP BY ALL
),
lines AS (
    SELECT db, count(*)::INTEGER AS history_days, regr_slope(coalesce(n, 0), day) AS slope,
        regr_intercept(coalesce(n, 0), day) AS intercept
    FROM (SELECT db, unnest(range(min(day), 0)) AS day FROM counts GROUP BY db)
    LEFT JOIN counts USING (db, day)
    GROUP BY db HAVING history_days >= 7
)
SELECT db, DATE '2024-02-01' + day::INTEGER AS forecast_day, history_days,
    greatest(intercept + slope * day, 1) AS forecast_rows
FROM lines, range(16) ahead(day)
