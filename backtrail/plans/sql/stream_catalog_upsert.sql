WITH $changes
SELECT c.backup_set_id, change_id, c.status = 'delete' AS deleted, c.media_set_id, u.database_name,
    u.backup_type, u.first_lsn::VARCHAR AS first_lsn, u.last_lsn::VARCHAR AS last_lsn,
    u.backup_finish_date
FROM last_changes c LEFT JOIN upserts u USING (change_id)
