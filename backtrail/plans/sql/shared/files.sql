all_backups AS (
    SELECT *, lower(rtrim(database_name, ' ')) AS db,
        CASE WHEN lower(rtrim(backup_type, ' ')) IN ('d', 'i', 'l', 'f', 'g', 'p', 'q')
            THEN upper(rtrim(backup_type, ' ')) END AS kind
    FROM backup_sets
),
all_files AS (
    SELECT b.*, m.family_sequence_number, m.mirror, m.physical_device_name AS physical_file_name,
        lower(rtrim(m.physical_device_name, ' ')) AS path, m.device_type AS device_code,
        CASE WHEN kind IN ('D', 'I') THEN 'Database' WHEN kind = 'L' THEN 'Log' END AS restore_type,
        CASE WHEN m.device_type IN (2, 102) THEN 'Disk'
            WHEN m.device_type IN (5, 105) THEN 'Tape' END AS device_type
    FROM all_backups b
    JOIN backup_media m ON m.media_set_id = b.media_set_id
        AND m.family_sequence_number BETWEEN b.first_family_number AND b.last_family_number
),
usable_files AS MATERIALIZED (
    SELECT * FROM all_files
    WHERE db IS NOT NULL AND NOT is_copy_only AND restore_type IS NOT NULL
        AND path NOT IN ('nul', 'nul:')
)
