WITH $files, $sightings,
present AS MATERIALIZED (
    FROM usable_files
    WHERE device_type IS DISTINCT FROM 'Disk'
        OR path IN (SELECT path FROM sightings WHERE size_bytes IS DISTINCT FROM 0)
    QUALIFY count(DISTINCT family_sequence_number) OVER (PARTITION BY backup_set_id)
        = last_family_number::INTEGER - first_family_number + 1
)
FROM (
    WITH RECURSIVE usable_files AS (FROM present), $usable, $chains
    SELECT db, $plan_columns FROM planned_files
)
