WITH RECURSIVE $catalog, $chains
SELECT db, $plan_columns FROM member_files
WHERE full_set_id IN (
    SELECT arg_min(backup_set_id, age) FROM fulls
    WHERE backup_start_date::DATE <= DATE '2024-01-15' GROUP BY db
)
