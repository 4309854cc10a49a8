WITH RECURSIVE $catalog, $chains, $calls, $moves,
asking AS (SELECT *, database_name AS name FROM calls WHERE mode IN (2, 3) AND name IS NOT NULL),
steps AS (
    SELECT request_id, name, restore_type, restore_order, bak_id, new_path AS file
    FROM asking JOIN member_files USING (full_set_id) JOIN moves ON old_path = physical_file_name
    UNION ALL BY NAME
    SELECT request_id, name FROM asking
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id $statement_order)::INTEGER AS statement_no,
    $statement
FROM steps
