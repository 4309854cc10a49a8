WITH $changes
FROM merged_media
