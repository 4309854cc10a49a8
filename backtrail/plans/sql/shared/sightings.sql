sightings AS (SELECT *, lower(rtrim(file_path, ' ')) AS path FROM storage_files)
