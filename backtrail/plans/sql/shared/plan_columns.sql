bak_id, restore_order, backup_set_id, restore_type, device_type, physical_file_name
