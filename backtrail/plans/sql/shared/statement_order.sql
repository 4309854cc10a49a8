ORDER BY restore_type NULLS LAST, restore_order, bak_id
