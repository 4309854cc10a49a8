WITH $readings
SELECT $reading_columns FROM id_range WHERE place <= 1000
