WITH RECURSIVE $catalog,
priced AS MATERIALIZED (
    SELECT *, greatest(coalesce(backup_size, 0), 0) AS bytes FROM usable WHERE last_lsn IS NOT NULL
),
moves AS MATERIALIZED (
    SELECT p.db, p.lsn, l.last_lsn, l.bytes
    FROM (SELECT DISTINCT db, last_lsn AS lsn FROM priced) p
    JOIN priced l ON l.db = p.db AND l.kind = 'L' AND l.first_lsn <= p.lsn AND p.lsn < l.last_lsn
),
sequences AS (
    FROM (
        SELECT db, backup_set_id AS full_set_id, last_lsn AS lsn, 1::BIGINT AS backups, bytes
        FROM priced WHERE kind = 'D'
        UNION ALL
        SELECT f.db, f.backup_set_id, d.last_lsn, 2, f.bytes + d.bytes
        FROM priced f JOIN priced d ON d.db = f.db AND d.database_backup_lsn = f.checkpoint_lsn
        WHERE f.kind = 'D' AND d.kind = 'I'
    )
    UNION ALL
    SELECT db, full_set_id, m.last_lsn, backups + 1, min(s.bytes + m.bytes)
    FROM sequences s JOIN moves m USING (db, lsn) GROUP BY ALL
)
SELECT DISTINCT ON (db) db, lsn::VARCHAR AS end_lsn, bytes AS total_bytes, backups, full_set_id
FROM sequences ORDER BY db, lsn DESC, bytes, backups, full_set_id
