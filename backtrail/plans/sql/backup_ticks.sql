SELECT backup_set_id, floor(epoch(backup_finish_date))::BIGINT AS finish_tick FROM backup_sets
