SELECT *, tick - $last_expired_tick AS seconds_early FROM counter_samples
WHERE id < (SELECT max(id) FROM counter_samples WHERE tick <= $last_expired_tick)
    AND (seconds_early <= 0) IS NOT TRUE
