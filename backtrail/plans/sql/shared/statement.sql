CASE restore_type
    WHEN 'Database' THEN format('restore database {} from DISK = ''{}'' with NORECOVERY{}',
        $quoted_name, replace(file, '''', ''''''), if(file ILIKE '%bak', ' , REPLACE', ''))
    WHEN 'Log' THEN format('restore log {} from DISK = ''{}'' with NORECOVERY',
        $quoted_name, replace(file, '''', ''''''))
    ELSE format('RESTORE DATABASE {} WITH RECOVERY', $quoted_name)
END AS statement
