WITH $catalog
SELECT backup_set_id, db, backup_size, median(backup_size) OVER earlier AS usual_size,
    if(backup_size < usual_size, 'shrunk', 'grown') AS direction
FROM usable WHERE kind = 'D' AND backup_finish_date IS NOT NULL AND backup_size > 0
WINDOW earlier AS (
    PARTITION BY db ORDER BY backup_finish_date, backup_set_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 2 AND backup_size NOT BETWEEN usual_size / 2 AND usual_size * 2
