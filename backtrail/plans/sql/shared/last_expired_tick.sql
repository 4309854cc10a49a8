epoch(TIMESTAMP '2024-01-16 12:00:00')::BIGINT
