WITH RECURSIVE $catalog, $chains, $device_lists,
steps AS (
    SELECT d.*, d.db AS name, stage, log_level FROM planned JOIN device_lists d USING (backup_set_id)
    UNION ALL BY NAME
    SELECT DISTINCT db AS name, 5 AS stage FROM planned
)
SELECT name AS db, row_number() OVER (
    PARTITION BY name ORDER BY stage, log_level, backup_set_id)::INTEGER AS statement_no,
    backup_set_id, $striped_statement AS statement
FROM steps
