WITH RECURSIVE $catalog, $chains
SELECT media_set_id, family_sequence_number, mirror, count(DISTINCT backup_set_id) AS backups,
    count(DISTINCT backup_set_id) FILTER (kind = 'D') AS fulls, count(DISTINCT db) AS dbs,
    min(bak_id) AS first_needed
FROM planned_files WHERE device_type = 'Tape' GROUP BY ALL
