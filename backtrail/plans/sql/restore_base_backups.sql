WITH $catalog, $heads
SELECT db, full_set_id, checkpoint_lsn::VARCHAR AS checkpoint_lsn, diff_set_id,
    base_lsn::VARCHAR AS base_lsn, first_log_set_id, seed_lsn::VARCHAR AS first_log_end_lsn
FROM heads WHERE age = 1
