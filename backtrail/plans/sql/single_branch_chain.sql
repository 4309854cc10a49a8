WITH RECURSIVE $catalog, $chains, $branch
SELECT db, row_number() OVER (PARTITION BY db ORDER BY stage, log_level)::INTEGER AS step_no,
    backup_set_id, kind AS backup_type
FROM planned WHERE stage < 4 OR backup_set_id IN (FROM branch)
