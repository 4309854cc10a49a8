WITH RECURSIVE $catalog, $chains,
marked AS (
    SELECT b.db, p.stage, backup_set_id IN (SELECT backup_set_id FROM restore_history) AS tested,
        (SELECT max(restore_date) FROM restore_history h
            WHERE h.backup_set_id = b.backup_set_id AND with_recovery) AS recovered_at
    FROM all_backups b LEFT JOIN planned p USING (backup_set_id) WHERE b.db IS NOT NULL
)
SELECT db, count(stage) AS planned_backups, count(stage) FILTER (tested) AS tested_backups,
    bool_or(tested) FILTER (stage = 1) AS full_tested, max(recovered_at) AS last_recovered_at
FROM marked GROUP BY db
