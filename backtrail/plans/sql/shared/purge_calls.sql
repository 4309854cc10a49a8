purge_calls AS MATERIALIZED (
    SELECT purge_id, row_number() OVER (ORDER BY run_at, purge_id) AS turn,
        if(run_at::DATE - end_datetime::DATE > 16, end_datetime, run_at - INTERVAL 16 DAY) AS cutoff,
        epoch(date_trunc('second', cutoff))::BIGINT AS cutoff_tick,
        coalesce(batch_size < 0, false) AS rejected,
        greatest(coalesce(batch_size, 1000), 0)::BIGINT
            * greatest(coalesce(max_iterations, 1), 0) AS budget
    FROM purge_requests
)
