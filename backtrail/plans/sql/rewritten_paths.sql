WITH RECURSIVE $moves
SELECT m.*, new_path FROM backup_media m LEFT JOIN moves ON old_path = physical_device_name
