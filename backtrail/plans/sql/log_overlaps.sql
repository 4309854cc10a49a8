WITH $catalog
SELECT a.backup_set_id, a.db,
    count(*) FILTER (a.first_lsn = b.first_lsn AND a.last_lsn = b.last_lsn) AS duplicates,
    count(*) FILTER (a.first_lsn = b.first_lsn AND a.last_lsn <> b.last_lsn) AS forks,
    count(*) FILTER (a.first_lsn <> b.first_lsn) AS other_overlaps
FROM advancing a JOIN advancing b ON b.db = a.db AND b.backup_set_id <> a.backup_set_id
    AND a.first_lsn < b.last_lsn AND b.first_lsn < a.last_lsn
GROUP BY ALL
