WITH RECURSIVE $catalog, $chains
SELECT db, bak_id, stage, log_level, backup_set_id, media_set_id, kind AS backup_type,
    first_family_number, last_family_number, first_lsn::VARCHAR AS first_lsn,
    last_lsn::VARCHAR AS last_lsn, database_backup_lsn::VARCHAR AS database_backup_lsn,
    if(stage = 1, checkpoint_lsn::VARCHAR, NULL) AS checkpoint_lsn, backup_finish_date,
    family_sequence_number, mirror, physical_file_name AS physical_device_name, device_code
FROM planned_files
