WITH RECURSIVE $catalog, $chains, $sightings
SELECT db, bak_id, backup_set_id, physical_file_name,
    if(path IN (SELECT path FROM sightings), 'empty', 'missing') AS problem
FROM planned_files
WHERE device_type = 'Disk'
    AND path NOT IN (SELECT path FROM sightings WHERE size_bytes IS DISTINCT FROM 0)
