FROM counter_samples WHERE tick <= $last_expired_tick
