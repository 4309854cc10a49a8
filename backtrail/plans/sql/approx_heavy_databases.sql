WITH $readings
SELECT db, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM readings WHERE db IS NOT NULL GROUP BY db
QUALIFY estimated_rows * 100 >= total_rows
