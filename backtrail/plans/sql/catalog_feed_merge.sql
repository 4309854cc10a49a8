WITH $changes
SELECT backup_set_id, origin, media_set_id, database_name, backup_type, is_copy_only,
    first_family_number, last_family_number, first_lsn::VARCHAR AS first_lsn,
    last_lsn::VARCHAR AS last_lsn, database_backup_lsn::VARCHAR AS database_backup_lsn,
    checkpoint_lsn::VARCHAR AS checkpoint_lsn, backup_start_date, backup_finish_date, server_name,
    backup_size
FROM merged_sets
