WITH $catalog,
openings AS (
    SELECT DISTINCT db, first_lsn AS low FROM advancing a
    WHERE NOT EXISTS (
        FROM advancing b
        WHERE b.db = a.db AND b.first_lsn < a.first_lsn AND a.first_lsn <= b.last_lsn)
),
stretches AS (
    SELECT l.db, low, max(last_lsn) AS high, max(backup_finish_date) AS window_end
    FROM advancing l ASOF JOIN openings o ON o.db = l.db AND l.first_lsn >= low GROUP BY ALL
),
bases AS (
    FROM usable b
    WHERE kind = 'D' OR kind = 'I' AND EXISTS (
        FROM usable f WHERE f.db = b.db AND f.kind = 'D' AND f.checkpoint_lsn = b.database_backup_lsn)
)
SELECT db, min(backup_finish_date) AS window_start, window_end, low::VARCHAR AS first_lsn,
    high::VARCHAR AS last_lsn, count(*) AS starting_points
FROM stretches JOIN bases b USING (db)
WHERE low <= b.last_lsn AND b.last_lsn < high AND backup_finish_date <= window_end
GROUP BY db, window_end, low, high
