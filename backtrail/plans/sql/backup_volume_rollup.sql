WITH $catalog
SELECT ['day', 'server', NULL, 'all'][grouping(server, finish_day) + 1] AS grain, server, finish_day,
    count(*) AS backups, sum(bytes)::BIGINT AS stored_bytes,
    count(*) FILTER (is_usable) AS usable_backups,
    sum(if(is_usable, bytes, 0))::BIGINT AS usable_bytes
FROM (
    SELECT lower(rtrim(server_name, ' ')) AS server, backup_finish_date::DATE AS finish_day,
        coalesce(compressed_backup_size, 0) AS bytes,
        backup_set_id IN (SELECT backup_set_id FROM usable) AS is_usable
    FROM backup_sets
)
GROUP BY ROLLUP (server, finish_day) HAVING count(*) > 0
