WITH timed AS (
    SELECT *, lower(rtrim(server_name, ' ')) AS server, (backup_start_date < max(backup_finish_date)
        OVER (PARTITION BY server ORDER BY backup_start_date, backup_set_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 10 MINUTE) AS continues
    FROM backup_sets WHERE server_name IS NOT NULL AND backup_finish_date >= backup_start_date
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY server ORDER BY backup_start_date, backup_set_id) AS window_no
    FROM timed
)
SELECT server, min(backup_start_date) AS window_start, max(backup_finish_date) AS window_end,
    count(*) AS backups, coalesce(sum(backup_size), 0)::BIGINT AS total_bytes
FROM numbered GROUP BY server, window_no
