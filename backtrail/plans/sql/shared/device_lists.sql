stripes AS (
    SELECT DISTINCT ON (backup_set_id, family_sequence_number) *, format('{} = ''{}''',
        CASE WHEN device_type = 'Tape' THEN 'TAPE' WHEN device_code = 9 THEN 'URL'
            WHEN device_code = 7 THEN 'VIRTUAL_DEVICE' ELSE 'DISK' END,
        replace(physical_file_name, '''', '''''')) AS item
    FROM usable_files ORDER BY backup_set_id, family_sequence_number, mirror
),
device_lists AS (
    SELECT backup_set_id, db, kind, restore_type,
        string_agg(item, ', ' ORDER BY family_sequence_number) AS devices
    FROM stripes GROUP BY ALL
)
