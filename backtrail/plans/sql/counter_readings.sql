FROM counter_samples
