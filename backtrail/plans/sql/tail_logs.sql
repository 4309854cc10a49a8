SELECT DISTINCT db, backup_set_id, first_lsn, last_lsn FROM ($restore_chain_detail) WHERE stage = 4
