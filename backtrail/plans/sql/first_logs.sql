SELECT db, backup_set_id, backup_finish_date
FROM ($restore_base_backups) JOIN backup_sets ON backup_set_id = first_log_set_id
