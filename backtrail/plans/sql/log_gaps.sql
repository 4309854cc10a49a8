WITH $catalog,
dead_ends AS (
    SELECT db, last_lsn AS low, min(backup_set_id) AS before_set_id FROM advancing a
    WHERE NOT EXISTS (
        FROM advancing b WHERE b.db = a.db AND b.first_lsn <= a.last_lsn AND a.last_lsn < b.last_lsn)
    GROUP BY ALL
),
gaps AS (
    SELECT DISTINCT ON (e.db, low) e.*, n.first_lsn AS high, n.backup_set_id AS after_set_id
    FROM dead_ends e JOIN advancing n ON n.db = e.db AND n.first_lsn > low
    ORDER BY e.db, low, n.first_lsn, n.backup_set_id
),
discarded AS (
    FROM all_backups ANTI JOIN usable USING (backup_set_id) WHERE kind = 'L' AND NOT is_copy_only
)
SELECT g.db, low::VARCHAR AS gap_start_lsn, high::VARCHAR AS gap_end_lsn, before_set_id,
    after_set_id, count(d.db) AS discarded_logs
FROM gaps g LEFT JOIN discarded d ON d.db = g.db AND d.first_lsn < high AND d.last_lsn > low
GROUP BY ALL
