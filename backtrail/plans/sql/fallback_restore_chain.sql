WITH RECURSIVE $catalog, $heads, $next_logs,
steps AS (
    FROM (
        SELECT db, 1 AS step_no, full_set_id AS backup_set_id, 'D' AS backup_type,
            if(diff_set_id IS NULL, base_lsn, NULL) AS lsn
        FROM bases WHERE age = 2
        UNION ALL
        SELECT db, 2, diff_set_id, 'I', base_lsn FROM bases WHERE age = 2 AND diff_set_id IS NOT NULL
    )
    UNION ALL
    SELECT db, step_no + 1, l.backup_set_id, 'L', l.last_lsn FROM steps JOIN next_logs l USING (db, lsn)
)
SELECT * EXCLUDE (lsn) FROM steps
