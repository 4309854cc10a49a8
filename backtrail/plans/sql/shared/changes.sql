messages AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN
        if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
    FROM catalog_feed
),
entries AS MATERIALIZED (
    SELECT change_id, unnest(list) AS entry, generate_subscripts(list, 1) AS place
    FROM (SELECT change_id, json_extract(body, '$.files[*]') AS list FROM messages)
),
given_values AS (
    SELECT change_id, form, json_extract(body, name) AS value
    FROM messages, (VALUES
        ('database_name', 'text'), ('backup_type', 'text'), ('is_copy_only', 'flag'),
        ('first_family_number', 'byte'), ('last_family_number', 'byte'),
        ('first_lsn', 'lsn'), ('last_lsn', 'lsn'),
        ('database_backup_lsn', 'lsn'), ('checkpoint_lsn', 'lsn'),
        ('backup_start_date', 'time'), ('backup_finish_date', 'time'), ('files', 'list')
    ) fields(name, form)
    UNION ALL
    SELECT change_id, form, json_extract(entry, name)
    FROM entries, (VALUES
        ('family_sequence_number', 'byte'), ('mirror', 'byte'),
        ('device_type', 'byte'), ('physical_device_name', 'text')
    ) fields(name, form)
),
malformed AS (
    SELECT change_id
    FROM (SELECT *, json_type(value) AS sent_as, json_extract_string(value, '$') AS text
        FROM given_values)
    WHERE sent_as <> 'NULL' AND NOT CASE form
        WHEN 'text' THEN sent_as = 'VARCHAR'
        WHEN 'flag' THEN sent_as = 'BOOLEAN'
        WHEN 'list' THEN sent_as = 'ARRAY'
        WHEN 'byte' THEN sent_as LIKE '%BIGINT' AND try_cast(text AS UTINYINT) IS NOT NULL
        WHEN 'lsn' THEN sent_as = 'VARCHAR' AND regexp_full_match(text, '\d{1,25}')
        WHEN 'time' THEN text NOT LIKE '0000%' AND text IS NOT DISTINCT FROM
            strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S.%g'), '%Y-%m-%d %H:%M:%S.%g')
    END
    UNION
    SELECT change_id FROM entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
),
changes AS MATERIALIZED (
    SELECT change_id, backup_set_id, media_set_id,
        body ->> 'database_name' AS database_name, body ->> 'backup_type' AS backup_type,
        try_cast(body ->> 'is_copy_only' AS BOOLEAN) AS is_copy_only,
        try_cast(body ->> 'first_family_number' AS SMALLINT) AS first_family_number,
        try_cast(body ->> 'last_family_number' AS SMALLINT) AS last_family_number,
        try_cast(body ->> 'first_lsn' AS DECIMAL(25, 0)) AS first_lsn,
        try_cast(body ->> 'last_lsn' AS DECIMAL(25, 0)) AS last_lsn,
        try_cast(body ->> 'database_backup_lsn' AS DECIMAL(25, 0)) AS database_backup_lsn,
        try_cast(body ->> 'checkpoint_lsn' AS DECIMAL(25, 0)) AS checkpoint_lsn,
        try_cast(body ->> 'backup_start_date' AS TIMESTAMP) AS backup_start_date,
        try_cast(body ->> 'backup_finish_date' AS TIMESTAMP) AS backup_finish_date,
        coalesce(json_array_length(body, 'files'), 0)::INTEGER AS file_count,
        CASE WHEN op = 'delete' THEN 'delete'
            WHEN op IS DISTINCT FROM 'upsert' THEN 'bad_op'
            WHEN body IS NULL THEN 'bad_json'
            WHEN change_id IN (FROM malformed) THEN 'bad_value'
            WHEN database_name IS NULL OR first_family_number IS NULL OR last_family_number IS NULL
                OR change_id IN (
                    SELECT change_id FROM entries
                    WHERE (entry ->> 'family_sequence_number') IS NULL OR (entry ->> 'mirror') IS NULL
                ) THEN 'missing_field'
            WHEN first_lsn > last_lsn THEN 'inverted'
            ELSE 'upsert' END AS status
    FROM messages
),
upserts AS (FROM changes WHERE status = 'upsert'),
last_changes AS (
    SELECT DISTINCT ON (backup_set_id) * FROM changes WHERE status IN ('upsert', 'delete')
    ORDER BY backup_set_id, change_id DESC
),
merged_sets AS MATERIALIZED (
    SELECT *, 'kept' AS origin FROM backup_sets ANTI JOIN last_changes USING (backup_set_id)
    UNION ALL BY NAME
    SELECT c.* EXCLUDE (change_id, file_count, status), s.server_name, s.backup_size,
        if(s.backup_set_id IS NULL, 'inserted', 'updated') AS origin
    FROM last_changes c LEFT JOIN backup_sets s USING (backup_set_id) WHERE status = 'upsert'
),
merged_media AS MATERIALIZED (
    SELECT DISTINCT ON (media_set_id, family_sequence_number, mirror) * EXCLUDE (place)
    FROM (
        FROM backup_media
        UNION ALL BY NAME
        SELECT media_set_id, change_id, place,
            try_cast(entry ->> 'family_sequence_number' AS SMALLINT) AS family_sequence_number,
            try_cast(entry ->> 'mirror' AS SMALLINT) AS mirror,
            entry ->> 'physical_device_name' AS physical_device_name,
            try_cast(entry ->> 'device_type' AS SMALLINT) AS device_type
        FROM upserts JOIN entries USING (change_id)
    )
    ORDER BY media_set_id, family_sequence_number, mirror, change_id DESC NULLS LAST, place DESC
)
