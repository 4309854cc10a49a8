WITH removed AS MATERIALIZED ($obsolete_backups),
sets_left AS (
    SELECT media_set_id, count(*) AS n FROM backup_sets ANTI JOIN removed USING (backup_set_id)
    GROUP BY ALL
),
media_left AS (
    SELECT media_set_id, count(*) AS n FROM backup_media
    WHERE media_set_id IN (SELECT media_set_id FROM sets_left)
        OR media_set_id NOT IN (SELECT media_set_id FROM removed)
    GROUP BY ALL
)
SELECT media_set_id, coalesce(s.n, 0) AS backups_left, coalesce(m.n, 0) AS files_left
FROM sets_left s FULL JOIN media_left m USING (media_set_id)
