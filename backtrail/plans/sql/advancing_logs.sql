WITH $catalog
SELECT db, backup_set_id, first_lsn::VARCHAR AS first_lsn, last_lsn::VARCHAR AS last_lsn
FROM advancing
