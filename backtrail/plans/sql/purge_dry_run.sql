WITH $purge_calls,
ends AS (
    SELECT purge_id, cutoff, cutoff_tick, budget, count(id) AS expired_rows, max(id) AS end_id
    FROM purge_calls LEFT JOIN counter_samples ON tick <= cutoff_tick GROUP BY ALL
)
SELECT purge_id, cutoff, cutoff_tick, expired_rows, min(id) AS begin_id, end_id,
    count(id) AS range_rows, if(count(id) < 2, 0, least(count(id), budget)) AS would_delete
FROM ends LEFT JOIN counter_samples ON id <= end_id
GROUP BY purge_id, cutoff, cutoff_tick, expired_rows, end_id, budget
