WITH $catalog
SELECT db, backup_set_id, backup_start_date FROM fulls WHERE backup_start_date < DATE '2024-01-16'
