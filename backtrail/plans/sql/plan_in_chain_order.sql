FROM ($restore_plan) ORDER BY db, bak_id
