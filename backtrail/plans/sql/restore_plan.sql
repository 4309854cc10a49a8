WITH RECURSIVE $catalog, $chains
SELECT db, $plan_columns FROM planned_files
