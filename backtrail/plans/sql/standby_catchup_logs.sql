WITH RECURSIVE $catalog, $next_logs,
states AS (
    SELECT lower(rtrim(destination_name, ' ')) AS destination, backup_set_id, with_recovery
    FROM restore_history WHERE destination_name IS NOT NULL
    QUALIFY restore_id = max(restore_id) OVER (PARTITION BY destination)
),
steps AS (
    SELECT destination, 0 AS step_no, db, backup_set_id, last_lsn AS lsn
    FROM states JOIN all_backups USING (backup_set_id) WHERE NOT with_recovery
    UNION ALL
    SELECT destination, step_no + 1, db, l.backup_set_id, l.last_lsn
    FROM steps JOIN next_logs l USING (db, lsn)
)
SELECT * EXCLUDE (lsn) FROM steps WHERE step_no > 0
