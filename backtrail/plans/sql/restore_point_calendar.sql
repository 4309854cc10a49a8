WITH $catalog, $heads,
choices AS (
    SELECT d.db, d.day, arg_min(f.backup_set_id, f.age) AS full_set_id
    FROM (SELECT DISTINCT db, backup_start_date::DATE AS day FROM fulls) d
    JOIN fulls f ON f.db = d.db AND f.backup_start_date::DATE <= d.day
    GROUP BY ALL
)
SELECT full_set_id, c.db, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY c.db ORDER BY min(day)) - 1 AS valid_to, diff_set_id
FROM choices c JOIN bases USING (full_set_id)
GROUP BY full_set_id, c.db, diff_set_id
