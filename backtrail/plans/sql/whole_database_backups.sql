WITH $files
SELECT backup_set_id, db, kind AS backup_type FROM all_backups WHERE kind IN ('D', 'I', 'L')
