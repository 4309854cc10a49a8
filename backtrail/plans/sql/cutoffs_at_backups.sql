SELECT backup_set_id,
    if(backup_finish_date < DATE '2024-01-16', backup_finish_date, $now - INTERVAL 16 DAY) AS cutoff
FROM backup_sets
