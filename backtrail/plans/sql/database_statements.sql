SELECT db, bak_id, $statement
FROM (SELECT *, db AS name, physical_file_name AS file FROM ($restore_plan))
WHERE restore_type = 'Database'
