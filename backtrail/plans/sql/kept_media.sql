FROM backup_media WHERE NOT regexp_full_match(physical_device_name, 'nul:? *', 'i')
