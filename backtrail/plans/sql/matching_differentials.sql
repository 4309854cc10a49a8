WITH $catalog
SELECT d.db, d.backup_set_id, d.backup_finish_date
FROM fulls f JOIN usable d ON d.db = f.db AND d.database_backup_lsn = f.checkpoint_lsn
WHERE f.age = 1 AND d.kind = 'I'
