WITH RECURSIVE $catalog,
choices AS MATERIALIZED (
    SELECT d.backup_set_id AS diff_set_id, d.db, f.backup_set_id AS full_set_id, row_number() OVER (
        PARTITION BY d.db ORDER BY d.backup_finish_date DESC NULLS LAST, d.backup_set_id
    )::INTEGER AS choice_no, d.last_lsn AS base_lsn
    FROM fulls f JOIN usable d ON d.db = f.db AND d.database_backup_lsn = f.checkpoint_lsn
    WHERE f.age = 1 AND d.kind = 'I'
),
first_logs AS MATERIALIZED (
    SELECT DISTINCT ON (diff_set_id) diff_set_id, l.db, l.backup_set_id, l.last_lsn
    FROM choices c JOIN usable l
        ON l.db = c.db AND l.kind = 'L' AND c.base_lsn BETWEEN l.first_lsn AND l.last_lsn
    ORDER BY diff_set_id, l.backup_finish_date NULLS FIRST, l.backup_set_id
),
tails AS (
    SELECT diff_set_id, l.* FROM first_logs f JOIN advancing l ON l.db = f.db AND l.first_lsn = f.last_lsn
    UNION
    SELECT diff_set_id, l.* FROM tails t JOIN advancing l
        ON l.db = t.db AND l.first_lsn = t.last_lsn AND l.database_backup_lsn = t.database_backup_lsn
),
chained AS (
    SELECT diff_set_id, unnest([full_set_id, diff_set_id]) AS backup_set_id FROM choices
    UNION SELECT diff_set_id, backup_set_id FROM first_logs
    UNION SELECT diff_set_id, backup_set_id FROM tails
)
SELECT diff_set_id, c.db, full_set_id, choice_no, count(*) FILTER (kind = 'L') AS logs,
    coalesce(sum(backup_size), 0)::BIGINT AS restore_bytes, max(last_lsn)::VARCHAR AS end_lsn
FROM choices c JOIN chained USING (diff_set_id) JOIN usable USING (backup_set_id) GROUP BY ALL
