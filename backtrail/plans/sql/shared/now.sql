TIMESTAMP '2024-02-01 12:00:00'
