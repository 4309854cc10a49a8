WITH $changes
SELECT change_id, c.backup_set_id, c.status, u.database_name, u.backup_type,
    u.first_lsn::VARCHAR AS first_lsn, u.last_lsn::VARCHAR AS last_lsn, u.backup_finish_date,
    u.file_count
FROM changes c LEFT JOIN upserts u USING (change_id)
