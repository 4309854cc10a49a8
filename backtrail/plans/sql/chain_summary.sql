WITH RECURSIVE $catalog, $chains
SELECT db, count(*) AS backups, count(*) FILTER (kind = 'L') AS logs,
    (SELECT count(*) FROM planned_files f WHERE f.db = planned.db) AS files,
    coalesce(max(log_level), 0) AS tail_depth, max(last_lsn)::VARCHAR AS end_lsn,
    max(backup_finish_date) AS recoverable_until,
    coalesce(sum(backup_size), 0)::BIGINT AS restore_bytes
FROM planned GROUP BY db
