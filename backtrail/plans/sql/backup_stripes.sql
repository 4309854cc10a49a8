WITH $files
SELECT backup_set_id, family_sequence_number, mirror, db, physical_file_name AS physical_device_name
FROM all_files
