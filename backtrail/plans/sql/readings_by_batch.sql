WITH $readings
SELECT $reading_columns, (place + 999) // 1000 AS batch_no FROM id_range
