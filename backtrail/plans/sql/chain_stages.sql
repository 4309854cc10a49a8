SELECT DISTINCT backup_set_id, db, backup_type, stage FROM ($restore_chain_detail)
