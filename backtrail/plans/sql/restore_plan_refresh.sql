WITH $changes,
earlier AS (WITH RECURSIVE $catalog, $chains FROM planned_files),
later AS (
    WITH RECURSIVE backup_sets AS (FROM merged_sets), backup_media AS (FROM merged_media),
        $catalog, $chains
    FROM planned_files
)
SELECT db, backup_set_id, family_sequence_number, mirror,
    CASE WHEN o.bak_id IS NULL THEN 'added' WHEN n.bak_id IS NULL THEN 'removed'
        ELSE 'changed' END AS difference,
    o.bak_id AS old_bak_id, n.bak_id AS new_bak_id,
    o.physical_file_name AS old_file_name, n.physical_file_name AS new_file_name
FROM earlier o FULL JOIN later n USING (db, backup_set_id, family_sequence_number, mirror)
WHERE old_bak_id IS DISTINCT FROM new_bak_id OR old_file_name IS DISTINCT FROM new_file_name
