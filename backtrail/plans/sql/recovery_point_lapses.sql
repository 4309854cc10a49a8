WITH $catalog, $targets,
moments AS (
    SELECT db, backup_finish_date AS lapse_start FROM usable WHERE backup_finish_date < $now
    UNION
    SELECT db, $now FROM targets
)
SELECT db, lapse_start, lead(lapse_start) OVER (PARTITION BY db ORDER BY lapse_start) AS lapse_end,
    floor(epoch(lapse_end - lapse_start))::BIGINT AS lapse_seconds, lapse_end = $now AS ongoing
FROM moments JOIN targets USING (db)
QUALIFY epoch(lapse_end - lapse_start) > rpo_minutes::BIGINT * 60
