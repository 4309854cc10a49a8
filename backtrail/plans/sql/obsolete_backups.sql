WITH $catalog,
anchors AS (
    SELECT DISTINCT ON (db) * FROM fulls WHERE backup_finish_date <= $now - INTERVAL 16 DAY
    ORDER BY db, age
)
SELECT b.backup_set_id, db, a.backup_set_id AS anchor_set_id, b.media_set_id, b.backup_size
FROM all_backups b JOIN anchors a USING (db)
WHERE b.backup_finish_date < a.backup_finish_date AND b.last_lsn < a.first_lsn
