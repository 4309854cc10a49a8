WITH $catalog
SELECT p.backup_set_id AS prev_set_id, n.backup_set_id AS next_set_id, p.db,
    p.last_lsn::VARCHAR AS link_lsn
FROM usable p JOIN advancing n USING (db, database_backup_lsn)
WHERE p.kind = 'L' AND n.first_lsn = p.last_lsn
