SELECT db, bak_id, backup_set_id, family_sequence_number, mirror FROM ($restore_chain_detail)
