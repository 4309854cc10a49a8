FROM counter_samples ANTI JOIN ($readings_in_range) USING (id)
