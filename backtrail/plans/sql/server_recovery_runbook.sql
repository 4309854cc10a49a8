WITH script AS (FROM ($restore_script) QUALIFY count(*) OVER (PARTITION BY db) > 1),
pairs AS (
    SELECT lower(rtrim(server_name, ' ')) AS server, lower(rtrim(database_name, ' ')) AS db,
        min(rpo_minutes) AS rpo_minutes
    FROM database_inventory GROUP BY ALL
)
SELECT server, row_number() OVER (
    PARTITION BY server ORDER BY rpo_minutes NULLS LAST, db, statement_no) AS line_no, db, statement
FROM pairs JOIN script USING (db)
