WITH $catalog, $heads
SELECT db, backup_set_id, b.base_lsn::VARCHAR AS base_lsn FROM bases b JOIN usable USING (db)
WHERE age = 1 AND kind = 'L' AND first_lsn <= b.base_lsn AND b.base_lsn <= last_lsn
