targets AS (
    SELECT lower(rtrim(database_name, ' ')) AS db, min(rpo_minutes) AS rpo_minutes,
        max(retention_days) AS retention_days
    FROM database_inventory GROUP BY 1
)
