WITH $files, $device_lists
SELECT destination, step_no AS statement_no, $striped_statement AS statement
FROM (SELECT *, destination AS name FROM ($standby_catchup_logs))
JOIN device_lists USING (backup_set_id)
