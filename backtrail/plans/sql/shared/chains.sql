$heads,
reached AS (
    SELECT h.full_set_id, l.db, l.backup_set_id, l.last_lsn, l.database_backup_lsn, 1 AS depth
    FROM heads h JOIN advancing l ON l.db = h.db AND l.first_lsn = h.seed_lsn
    UNION
    SELECT r.full_set_id, l.db, l.backup_set_id, l.last_lsn, l.database_backup_lsn, r.depth + 1
    FROM reached r JOIN advancing l ON l.db = r.db AND l.first_lsn = r.last_lsn
        AND l.database_backup_lsn = r.database_backup_lsn
),
members AS MATERIALIZED (
    SELECT m.full_set_id, h.age, m.stage, m.log_level, u.*
    FROM (
        SELECT full_set_id, unnest([full_set_id, diff_set_id, first_log_set_id]) AS backup_set_id,
            unnest([1, 2, 3]) AS stage, NULL::INTEGER AS log_level
        FROM heads
        UNION ALL
        SELECT full_set_id, backup_set_id, 4, min(depth) FROM reached GROUP BY 1, 2
    ) m
    JOIN usable u USING (backup_set_id)
    JOIN heads h USING (full_set_id)
),
member_files AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY full_set_id, family_sequence_number ORDER BY bak_id)::INTEGER AS restore_order
    FROM (
        SELECT m.full_set_id, m.age, m.stage, m.log_level, f.*, row_number() OVER (
            PARTITION BY m.full_set_id
            ORDER BY m.stage, m.log_level, f.backup_set_id, f.family_sequence_number, f.mirror
        )::INTEGER AS bak_id
        FROM members m JOIN usable_files f USING (backup_set_id)
    )
),
planned AS (FROM members WHERE age = 1),
planned_files AS (FROM member_files WHERE age = 1)
