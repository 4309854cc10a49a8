WITH $files
SELECT backup_set_id, family_sequence_number, mirror, db, kind AS backup_type, restore_type,
    device_type, physical_file_name
FROM usable_files
