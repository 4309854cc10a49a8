tail AS MATERIALIZED (FROM planned WHERE stage = 4),
parents AS MATERIALIZED (
    SELECT c.backup_set_id, min(p.backup_set_id) AS parent_id
    FROM tail c JOIN tail p ON p.db = c.db AND p.log_level = c.log_level - 1
        AND p.last_lsn = c.first_lsn AND p.database_backup_lsn = c.database_backup_lsn
    GROUP BY ALL
),
branch AS (
    SELECT first(backup_set_id ORDER BY last_lsn DESC, log_level, backup_set_id) AS backup_set_id
    FROM tail GROUP BY db
    UNION ALL
    SELECT parent_id FROM branch JOIN parents USING (backup_set_id)
)
