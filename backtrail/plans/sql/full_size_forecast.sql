WITH $catalog
SELECT db, count(*) AS fulls,
    first(backup_size ORDER BY backup_finish_date DESC, backup_set_id) AS latest_bytes,
    greatest(0, regr_intercept(
        backup_size, epoch(backup_finish_date - ($now + INTERVAL 30 DAY)))) AS forecast_bytes
FROM usable WHERE kind = 'D' AND backup_finish_date IS NOT NULL AND backup_size > 0
GROUP BY db HAVING count(DISTINCT backup_finish_date::DATE) >= 3
