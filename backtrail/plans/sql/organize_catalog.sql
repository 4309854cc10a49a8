WITH $catalog
SELECT db, count(*) AS backups,
    count(*) FILTER (backup_set_id IN (SELECT backup_set_id FROM usable)) AS usable_backups
FROM all_backups GROUP BY db
