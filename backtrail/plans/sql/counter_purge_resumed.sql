$counter_purge_in_batches
