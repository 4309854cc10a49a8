SELECT 'counter_samples' AS table_name, $now - INTERVAL 16 DAY AS cutoff,
    ($last_expired_tick)::BIGINT AS cutoff_tick, begin_id, end_id,
    (SELECT count(*) FROM ($counter_purge)) AS records_deleted, rows_left, first_id_left
FROM ($range_bounds), (
    SELECT count(*) AS rows_left, min(id) AS first_id_left
    FROM counter_samples ANTI JOIN ($counter_purge) USING (id)
)
