next_logs AS MATERIALIZED (
    SELECT DISTINCT ON (p.db, p.lsn) p.lsn, l.*
    FROM (SELECT DISTINCT db, last_lsn AS lsn FROM all_backups) p
    JOIN advancing l ON l.db = p.db AND l.first_lsn <= p.lsn AND p.lsn < l.last_lsn
    ORDER BY p.db, p.lsn, l.last_lsn DESC, l.backup_set_id
)
