WITH $files
SELECT backup_set_id, db, kind AS backup_type FROM all_backups WHERE is_copy_only IS FALSE
