FROM counter_samples QUALIFY tick IS NULL OR tick > max(tick) OVER () - 16 * 86400
