SELECT db, checkpoint_lsn FROM ($restore_base_backups)
