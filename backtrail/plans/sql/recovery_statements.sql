SELECT name AS db, format('RESTORE DATABASE {} WITH RECOVERY', $quoted_name) AS statement
FROM (SELECT DISTINCT lower(rtrim(database_name, ' ')) AS name FROM backup_sets)
WHERE name IS NOT NULL
