SELECT db, first_log_end_lsn AS seed_lsn FROM ($restore_base_backups) WHERE seed_lsn IS NOT NULL
