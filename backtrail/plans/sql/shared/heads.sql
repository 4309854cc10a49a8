bases AS MATERIALIZED (
    SELECT DISTINCT ON (f.backup_set_id) f.db, f.age, f.backup_set_id AS full_set_id,
        f.checkpoint_lsn, d.backup_set_id AS diff_set_id,
        if(d.backup_set_id IS NULL, f.last_lsn, d.last_lsn) AS base_lsn
    FROM fulls f
    LEFT JOIN (FROM usable WHERE kind = 'I') d
        ON d.db = f.db AND d.database_backup_lsn = f.checkpoint_lsn
    ORDER BY f.backup_set_id, d.backup_finish_date DESC NULLS LAST, d.backup_set_id
),
heads AS MATERIALIZED (
    SELECT DISTINCT ON (b.full_set_id) b.*,
        l.backup_set_id AS first_log_set_id, l.last_lsn AS seed_lsn
    FROM bases b
    LEFT JOIN (FROM usable WHERE kind = 'L') l
        ON l.db = b.db AND l.first_lsn <= b.base_lsn AND b.base_lsn <= l.last_lsn
    ORDER BY b.full_set_id, l.backup_finish_date NULLS FIRST, l.backup_set_id
)
