SELECT db, gap_start_lsn, gap_end_lsn FROM ($log_gaps)
