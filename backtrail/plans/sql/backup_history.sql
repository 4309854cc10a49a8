WITH $files
SELECT * EXCLUDE (kind) REPLACE (
    kind AS backup_type, first_lsn::VARCHAR AS first_lsn, last_lsn::VARCHAR AS last_lsn,
    database_backup_lsn::VARCHAR AS database_backup_lsn, checkpoint_lsn::VARCHAR AS checkpoint_lsn)
FROM all_backups
