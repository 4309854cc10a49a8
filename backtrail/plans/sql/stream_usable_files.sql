$usable_backup_files
