WITH RECURSIVE $catalog, $chains,
written AS MATERIALIZED (
    FROM all_files WHERE backup_finish_date IS NOT NULL AND device_code IN (2, 102, 9)
        AND path NOT IN ('nul', 'nul:')
)
SELECT DISTINCT ON (f.backup_set_id, f.family_sequence_number, f.mirror)
    f.backup_set_id, f.family_sequence_number, f.mirror, f.db, f.path,
    o.backup_set_id AS overwritten_by, o.backup_finish_date AS overwritten_at,
    f.backup_set_id IN (SELECT backup_set_id FROM planned) AS in_plan
FROM written f
JOIN written o ON o.path = f.path AND o.media_set_id <> f.media_set_id
    AND o.backup_finish_date > f.backup_finish_date
ORDER BY o.backup_finish_date, o.backup_set_id
