WITH $catalog,
ended AS MATERIALIZED (
    SELECT db, backup_set_id, kind, last_lsn, checkpoint_lsn, database_backup_lsn
    FROM usable WHERE last_lsn IS NOT NULL
),
starts AS MATERIALIZED (
    SELECT db, backup_set_id AS full_id, backup_set_id AS diff_id, last_lsn FROM ended WHERE kind = 'D'
    UNION ALL
    SELECT f.db, f.backup_set_id, d.backup_set_id, d.last_lsn
    FROM ended f JOIN ended d ON d.db = f.db AND d.database_backup_lsn = f.checkpoint_lsn
    WHERE f.kind = 'D' AND d.kind = 'I'
),
-- The positions that at most one log leads on from.
narrows AS MATERIALIZED (
    SELECT p.db, p.lsn, min(l.backup_set_id) AS only_log
    FROM (SELECT DISTINCT db, last_lsn AS lsn FROM ended) p
    LEFT JOIN advancing l ON l.db = p.db AND l.first_lsn <= p.lsn AND p.lsn < l.last_lsn
    GROUP BY ALL HAVING count(*) = 1
),
losses AS MATERIALIZED (
    SELECT b.db, b.backup_set_id, b.kind, max(s.last_lsn) FILTER (
        b.backup_set_id IS NULL OR b.backup_set_id NOT IN (full_id, diff_id)) AS start
    FROM (SELECT db, backup_set_id, kind FROM ended UNION SELECT db, NULL, NULL FROM ended) b
    JOIN starts s USING (db) GROUP BY ALL
),
reaches AS MATERIALIZED (
    SELECT *, least(
        (SELECT min(lsn) FROM narrows n WHERE n.db = x.db AND only_log IS NULL AND lsn >= start),
        (SELECT min(lsn) FROM narrows WHERE only_log = x.backup_set_id AND lsn >= start)) AS reach
    FROM losses x
)
SELECT x.backup_set_id, db, x.kind AS backup_type, whole.reach::VARCHAR AS end_lsn,
    x.reach::VARCHAR AS end_lsn_without
FROM reaches x JOIN (FROM reaches WHERE backup_set_id IS NULL) whole USING (db)
WHERE x.reach IS DISTINCT FROM whole.reach
