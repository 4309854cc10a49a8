WITH RECURSIVE $catalog, $chains
SELECT full_set_id, h.db, diff_set_id, first_log_set_id, count(log_level) AS tail_logs,
    coalesce(max(log_level), 0) AS tail_depth, max(last_lsn)::VARCHAR AS end_lsn
FROM heads h JOIN members USING (full_set_id) GROUP BY ALL
