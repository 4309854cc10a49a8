WITH RECURSIVE $catalog,
successors AS MATERIALIZED (
    SELECT p.backup_set_id AS one, n.backup_set_id AS other
    FROM advancing p JOIN advancing n USING (db, database_backup_lsn) WHERE n.first_lsn = p.last_lsn
),
links AS MATERIALIZED (FROM successors UNION ALL SELECT other, one FROM successors),
spread AS (
    SELECT backup_set_id AS origin, backup_set_id FROM advancing
    WHERE backup_set_id NOT IN (SELECT other FROM successors)
    UNION
    SELECT origin, other FROM spread JOIN links ON one = backup_set_id
)
SELECT min(backup_set_id) AS run_id, db, count(*) AS logs, min(first_lsn)::VARCHAR AS first_lsn,
    max(last_lsn)::VARCHAR AS last_lsn, min(backup_finish_date) AS first_finish,
    max(backup_finish_date) AS last_finish
FROM advancing
JOIN (SELECT backup_set_id, min(origin) AS run FROM spread GROUP BY ALL) USING (backup_set_id)
GROUP BY db, run
