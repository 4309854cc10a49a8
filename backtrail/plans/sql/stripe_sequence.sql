WITH RECURSIVE $catalog, $chains
SELECT db, restore_order, backup_set_id, family_sequence_number, mirror FROM planned_files
