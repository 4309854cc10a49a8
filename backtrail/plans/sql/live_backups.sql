WITH $catalog, $heads,
horizons AS (
    SELECT db, full_set_id, least(checkpoint_lsn, base_lsn) AS horizon FROM bases WHERE age = 1
)
SELECT db, backup_set_id, kind AS backup_type, backup_size, horizon::VARCHAR AS horizon_lsn
FROM usable JOIN horizons USING (db)
WHERE backup_set_id = full_set_id
    OR kind = 'I' AND database_backup_lsn >= horizon
    OR kind = 'L' AND last_lsn >= horizon
