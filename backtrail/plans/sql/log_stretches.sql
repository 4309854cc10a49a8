WITH RECURSIVE $catalog,
logs AS MATERIALIZED (FROM advancing WHERE database_backup_lsn IS NOT NULL),
ends AS (SELECT *, unnest([first_lsn, last_lsn]) AS lsn FROM logs),
undisturbed AS (
    SELECT l.* FROM logs l JOIN ends e USING (db, database_backup_lsn)
    WHERE l.first_lsn < e.lsn AND e.lsn <= l.last_lsn GROUP BY ALL HAVING count(*) = 2
),
runs_on AS MATERIALIZED (
    SELECT l.backup_set_id AS earlier, n.backup_set_id AS later
    FROM undisturbed l JOIN logs n USING (db, database_backup_lsn) WHERE n.first_lsn = l.last_lsn
),
members AS (
    SELECT backup_set_id AS first_set_id, backup_set_id
    FROM logs WHERE backup_set_id NOT IN (SELECT later FROM runs_on)
    UNION ALL
    SELECT first_set_id, later FROM members JOIN runs_on ON earlier = backup_set_id
)
SELECT first_set_id, db, database_backup_lsn::VARCHAR AS database_backup_lsn,
    min(first_lsn)::VARCHAR AS first_lsn, max(last_lsn)::VARCHAR AS last_lsn, count(*) AS logs,
    sum(greatest(backup_size, 0))::BIGINT AS bytes
FROM members JOIN usable USING (backup_set_id) GROUP BY first_set_id, db, database_backup_lsn
