FROM ($restore_plan) ORDER BY db, restore_order, bak_id
