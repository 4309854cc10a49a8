WITH $catalog
SELECT d.backup_set_id, d.db,
    CASE WHEN d.database_backup_lsn IS NULL THEN 'no_pointer'
        WHEN count(f.db) > 0 THEN 'base_unusable' ELSE 'base_missing' END AS reason,
    min(f.backup_set_id) AS base_set_id, d.backup_size
FROM usable d
LEFT JOIN (FROM all_backups WHERE kind = 'D') f
    ON f.db = d.db AND f.checkpoint_lsn = d.database_backup_lsn
LEFT JOIN usable u ON u.backup_set_id = f.backup_set_id
WHERE d.kind = 'I'
GROUP BY d.backup_set_id, d.db, d.database_backup_lsn, d.backup_size HAVING count(u.db) = 0
