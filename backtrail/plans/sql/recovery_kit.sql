WITH $changes, $sightings,
names AS (
    SELECT DISTINCT database_name AS name, lower(rtrim(database_name, ' ')) AS db FROM database_inventory
),
present AS MATERIALIZED (
    WITH RECURSIVE backup_sets AS (FROM merged_sets), backup_media AS (FROM merged_media), $files, $moves
    SELECT f.* REPLACE (new_path AS physical_file_name)
    FROM usable_files f JOIN merged_media m USING (media_set_id, family_sequence_number, mirror)
    JOIN moves ON old_path = f.physical_file_name
    WHERE f.device_type IS DISTINCT FROM 'Disk' OR m.change_id IS NOT NULL
        OR path IN (SELECT path FROM sightings WHERE size_bytes IS DISTINCT FROM 0)
    QUALIFY count(DISTINCT family_sequence_number) OVER (PARTITION BY backup_set_id)
        = last_family_number::INTEGER - first_family_number + 1
),
chosen AS (
    WITH RECURSIVE all_backups AS (SELECT DISTINCT ON (backup_set_id) * FROM present),
        usable_files AS (FROM present), $usable, $chains, $branch, $device_lists
    SELECT d.*, stage, log_level FROM planned JOIN device_lists d USING (backup_set_id)
    WHERE stage < 4 OR backup_set_id IN (FROM branch)
),
steps AS (FROM names JOIN chosen USING (db) UNION ALL BY NAME SELECT name, 5 AS stage FROM names)
SELECT name AS database_name,
    row_number() OVER (PARTITION BY name ORDER BY stage, log_level)::INTEGER AS statement_no,
    backup_set_id, $striped_statement AS statement
FROM steps
