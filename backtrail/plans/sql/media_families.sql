FROM backup_media
