WITH $files
SELECT backup_set_id, problem, database_name
FROM (
    SELECT *, unnest([
        if(coalesce(db, '') = '', 'no_name', NULL),
        if(kind IS NULL, 'bad_type', NULL),
        if(is_copy_only IS NULL, 'no_copy_flag', NULL),
        if(first_lsn + last_lsn + database_backup_lsn + checkpoint_lsn IS NULL, 'no_lsn', NULL),
        if(first_lsn > last_lsn, 'inverted_lsn', NULL),
        if(backup_start_date IS NULL OR backup_finish_date IS NULL, 'no_date', NULL),
        if(backup_finish_date < backup_start_date, 'finish_before_start', NULL),
        if(backup_set_id IN (SELECT backup_set_id FROM all_files WHERE path IS NOT NULL),
            NULL, 'no_file')
    ]) AS problem
    FROM all_backups
)
WHERE problem IS NOT NULL
