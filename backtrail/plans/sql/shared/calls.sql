calls AS MATERIALIZED (
    SELECT r.request_id, r.database_name, coalesce(r.output_mode, 1) AS mode,
        arg_min(f.backup_set_id, f.age) AS full_set_id
    FROM restore_requests r
    LEFT JOIN fulls f ON f.db = lower(rtrim(r.database_name, ' '))
        AND f.backup_start_date::DATE <= coalesce(r.max_full_date, 'infinity'::DATE)
    GROUP BY ALL
)
