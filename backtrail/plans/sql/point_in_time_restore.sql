WITH RECURSIVE $catalog, $next_logs,
from_full AS (
    SELECT DISTINCT ON (request_id) request_id, stop_at, f.*
    FROM restore_requests r
    JOIN usable f ON f.db = lower(rtrim(r.database_name, ' ')) AND f.kind = 'D'
        AND f.backup_finish_date <= stop_at
    ORDER BY request_id, f.backup_finish_date DESC, f.backup_set_id
),
from_diff AS (
    SELECT DISTINCT ON (request_id) request_id, stop_at, d.*
    FROM from_full f
    JOIN usable d ON d.db = f.db AND d.kind = 'I' AND d.database_backup_lsn = f.checkpoint_lsn
        AND d.backup_finish_date <= stop_at
    ORDER BY request_id, d.backup_finish_date DESC, d.backup_set_id
),
steps AS (
    SELECT request_id, stop_at, db, step_no, backup_set_id, kind, last_lsn, false AS reaches_stop,
        step_no = max(step_no) OVER (PARTITION BY request_id) AS goes_on
    FROM (SELECT *, 1 AS step_no FROM from_full UNION ALL SELECT *, 2 FROM from_diff)
    UNION ALL
    SELECT request_id, stop_at, s.db, step_no + 1, l.backup_set_id, 'L', l.last_lsn,
        (l.backup_finish_date >= stop_at) IS TRUE, (l.backup_finish_date >= stop_at) IS NOT TRUE
    FROM steps s JOIN next_logs l ON l.db = s.db AND l.lsn = s.last_lsn WHERE goes_on
)
SELECT request_id, step_no, backup_set_id, kind AS backup_type, reaches_stop FROM steps
