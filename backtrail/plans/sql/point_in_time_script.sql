WITH $files, $device_lists,
chosen AS MATERIALIZED (
    SELECT *, db AS name FROM ($point_in_time_restore) JOIN device_lists USING (backup_set_id)
),
steps AS (
    FROM chosen
    UNION ALL BY NAME
    SELECT request_id, name, step_no + 1 AS step_no FROM chosen WHERE reaches_stop
),
moments AS (
    SELECT DISTINCT request_id,
        rtrim(rtrim(strftime(stop_at, '%Y-%m-%dT%H:%M:%S.%g'), '0'), '.') AS moment
    FROM restore_requests
)
SELECT request_id, step_no AS statement_no,
    $striped_statement || if(kind = 'L', format(' , STOPAT = ''{}''', moment), '') AS statement
FROM steps JOIN moments USING (request_id)
