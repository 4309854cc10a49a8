if(kind IS NULL, format('RESTORE DATABASE {} WITH RECOVERY', $quoted_name),
    format('restore {} {} from {} with NORECOVERY{}',
        lower(restore_type), $quoted_name, devices, if(kind = 'D', ' , REPLACE', '')))
