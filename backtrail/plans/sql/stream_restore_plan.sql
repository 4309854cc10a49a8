$restore_plan
