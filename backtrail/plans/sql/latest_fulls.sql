WITH $catalog
SELECT db, backup_set_id, backup_finish_date FROM fulls WHERE age = 1
