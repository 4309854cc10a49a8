WITH RECURSIVE $catalog, $chains, $calls
SELECT request_id, calls.database_name, $plan_columns
FROM calls JOIN member_files USING (full_set_id) WHERE mode IN (1, 3)
