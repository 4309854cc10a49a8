$counter_purge
