WITH RECURSIVE $catalog, $chains,
steps AS (
    SELECT db AS name, restore_type, restore_order, bak_id, physical_file_name AS file
    FROM planned_files
    UNION ALL BY NAME
    SELECT DISTINCT db AS name FROM all_backups WHERE db IS NOT NULL
)
SELECT name AS db, row_number() OVER (PARTITION BY name $statement_order)::INTEGER AS statement_no,
    $statement
FROM steps
