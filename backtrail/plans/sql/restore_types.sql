WITH $files
SELECT backup_set_id, db, kind AS backup_type,
    MAP {'D': 'Database', 'I': 'Database', 'L': 'Log'}[kind] AS restore_type
FROM all_backups
