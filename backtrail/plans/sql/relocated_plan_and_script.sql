WITH steps AS (
    SELECT db AS name, restore_type, restore_order, bak_id, physical_file_name AS file
    FROM ($relocated_outputs)
    UNION ALL BY NAME
    SELECT DISTINCT lower(rtrim(database_name, ' ')) AS name FROM backup_sets WHERE name IS NOT NULL
)
SELECT name AS db, row_number() OVER (PARTITION BY name $statement_order)::INTEGER AS statement_no,
    $statement, bak_id, restore_order, file AS physical_file_name
FROM steps
