WITH plans AS (
    SELECT request_id, count(*) AS n, arg_max(physical_file_name, bak_id) AS last_file_name
    FROM ($requested_restore_plans) GROUP BY ALL
),
scripts AS (SELECT request_id, count(*) AS n FROM ($requested_restore_scripts) GROUP BY ALL)
SELECT DISTINCT request_id, coalesce(plans.n, 0) AS plan_rows, coalesce(scripts.n, 0) AS statements,
    last_file_name
FROM restore_requests LEFT JOIN plans USING (request_id) LEFT JOIN scripts USING (request_id)
