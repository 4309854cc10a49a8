"""Models fitted on historical data to estimate restore times, growth, risk and schedules."""
