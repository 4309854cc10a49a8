SELECT db, base_lsn FROM ($restore_base_backups)
