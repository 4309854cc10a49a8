WITH $readings
SELECT $reading_columns FROM id_range
