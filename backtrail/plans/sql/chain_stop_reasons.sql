WITH RECURSIVE $catalog, $chains,
ends AS (
    SELECT db, max(last_lsn) AS end_lsn, count(last_lsn) = count(*) AS known FROM planned GROUP BY db
)
SELECT d.db,
    CASE WHEN known IS NULL THEN 'no_full' WHEN NOT known THEN 'unknown_end'
        WHEN count(l.db) = 0 THEN 'complete'
        WHEN bool_or(l.first_lsn = end_lsn) THEN 'lineage_change'
        WHEN bool_or(l.first_lsn < end_lsn) THEN 'overlap' ELSE 'gap' END AS reason,
    if(known, count(l.db), NULL) AS stranded_logs,
    if(known, first(l.backup_set_id ORDER BY l.first_lsn, l.backup_set_id), NULL) AS next_set_id
FROM (SELECT DISTINCT db FROM all_backups WHERE db IS NOT NULL) d
LEFT JOIN ends USING (db)
LEFT JOIN advancing l ON l.db = d.db AND l.last_lsn > end_lsn
GROUP BY d.db, known
