WITH aliased AS (
    SELECT *, 'db' || dense_rank() OVER (ORDER BY db) AS db_alias FROM ($restore_plan)
),
renamed AS (
    SELECT *, if(db = '', physical_file_name,
        regexp_replace(physical_file_name, regexp_escape(db), db_alias, 'gi')) AS file
    FROM aliased
)
SELECT db_alias, bak_id, restore_order, restore_type, device_type,
    if(device_type = 'Disk', regexp_replace(file, '^\\\\[^\\]*', '\\\\masked'), file)
        AS masked_file_name
FROM renamed
