WITH RECURSIVE $moves
SELECT media_set_id, family_sequence_number, mirror, old_path, new_path, rules_applied
FROM backup_media JOIN moves ON old_path = physical_device_name WHERE new_path <> old_path
