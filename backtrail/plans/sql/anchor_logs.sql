SELECT db, backup_set_id FROM ($tail_levels) WHERE log_level = 1
