SELECT DISTINCT db, backup_set_id, log_level FROM ($restore_chain_detail) WHERE stage = 4
