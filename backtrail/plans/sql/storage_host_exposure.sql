WITH RECURSIVE $catalog, $chains,
hosted AS (
    SELECT db, regexp_extract(lower(physical_file_name), '^(\\\\|https://)([^\\/]*)', 2) AS host,
        count(DISTINCT host) OVER (PARTITION BY backup_set_id, family_sequence_number) AS places
    FROM planned_files
)
SELECT host, count(*) AS files, count(DISTINCT db) AS dbs_using,
    count(DISTINCT db) FILTER (places = 1) AS dbs_broken
FROM hosted WHERE host NOT IN ('', '.') GROUP BY host
