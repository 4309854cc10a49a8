WITH RECURSIVE $files,
known AS (FROM all_backups WHERE db IS NOT NULL AND kind IN ('D', 'I', 'L')),
restores AS MATERIALIZED (
    SELECT *, lower(rtrim(destination_name, ' ')) AS destination,
        lag(restore_id) OVER (PARTITION BY destination ORDER BY restore_id) AS previous_id
    FROM restore_history LEFT JOIN known USING (backup_set_id) WHERE destination_name IS NOT NULL
),
judged AS MATERIALIZED (
    SELECT r.*, CASE
        WHEN r.kind IS NULL THEN 'unknown'
        WHEN r.kind = 'D' THEN 'full'
        WHEN p.with_recovery IS NOT FALSE THEN 'not_waiting'
        WHEN p.db = r.db AND (
            r.kind = 'I' AND p.kind = 'D' AND p.checkpoint_lsn = r.database_backup_lsn
            OR r.kind = 'L' AND p.last_lsn BETWEEN r.first_lsn AND r.last_lsn) THEN 'linked'
        ELSE 'unlinked' END AS verdict
    FROM restores r LEFT JOIN restores p ON p.restore_id = r.previous_id
),
based AS (
    SELECT restore_id, restore_id AS base_restore_id FROM judged WHERE verdict = 'full'
    UNION ALL
    SELECT j.restore_id, base_restore_id
    FROM based b JOIN judged j ON j.previous_id = b.restore_id AND j.verdict = 'linked'
)
SELECT restore_id, destination, backup_set_id, verdict, base_restore_id
FROM judged LEFT JOIN based USING (restore_id)
