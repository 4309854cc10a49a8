WITH $sightings
SELECT path, count(*) AS sightings, max(size_bytes) AS size_bytes, max(modified_at) AS modified_at
FROM sightings ANTI JOIN backup_media ON path = lower(rtrim(physical_device_name, ' '))
GROUP BY path
