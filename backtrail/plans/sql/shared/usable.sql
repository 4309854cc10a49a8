usable AS MATERIALIZED (
    SELECT * FROM all_backups WHERE backup_set_id IN (SELECT backup_set_id FROM usable_files)
),
advancing AS MATERIALIZED (
    SELECT db, backup_set_id, first_lsn, last_lsn, database_backup_lsn, backup_finish_date
    FROM usable WHERE kind = 'L' AND first_lsn < last_lsn
),
fulls AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY db ORDER BY backup_finish_date DESC NULLS LAST, backup_set_id) AS age
    FROM usable WHERE kind = 'D' AND backup_start_date IS NOT NULL
)
