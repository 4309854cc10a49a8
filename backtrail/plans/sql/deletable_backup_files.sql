WITH $files, $sightings
SELECT path, count(DISTINCT backup_set_id) AS backups, max(size_bytes) AS size_bytes
FROM sightings JOIN all_files USING (path) LEFT JOIN ($obsolete_backups) USING (backup_set_id)
GROUP BY path HAVING count(anchor_set_id) = count(*)
