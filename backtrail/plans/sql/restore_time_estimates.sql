WITH RECURSIVE $catalog, $chains,
curves AS (
    SELECT kind, regr_intercept(ln(duration_seconds), ln(backup_size)) AS intercept,
        regr_slope(ln(duration_seconds), ln(backup_size)) AS slope
    FROM restore_history JOIN usable USING (backup_set_id)
    WHERE duration_seconds > 0 AND backup_size > 0
    GROUP BY kind HAVING count(DISTINCT backup_size) > 1
),
estimates AS (
    SELECT db, exp(intercept + slope * ln(if(backup_size > 0, backup_size, NULL))) AS seconds
    FROM planned LEFT JOIN curves USING (kind)
)
SELECT db, coalesce(sum(seconds), 0) AS estimated_seconds, count(seconds) AS estimated_backups,
    count(*) - count(seconds) AS unknown_backups
FROM estimates GROUP BY db
