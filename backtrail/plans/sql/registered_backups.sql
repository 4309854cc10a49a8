WITH $files, $targets
SELECT backup_set_id, db, kind AS backup_type FROM all_backups JOIN targets USING (db)
