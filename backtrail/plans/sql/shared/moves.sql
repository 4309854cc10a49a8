rules AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY rule_id) AS turn FROM path_rewrites),
rewriting AS (
    SELECT DISTINCT physical_device_name AS old_path, physical_device_name AS new_path,
        0 AS rules_applied, 0::BIGINT AS turn
    FROM backup_media WHERE physical_device_name IS NOT NULL
    UNION ALL
    SELECT old_path, rewritten, rules_applied + (rewritten <> new_path)::INTEGER, turn + 1
    FROM (
        SELECT w.*, if(r.old_text = '', w.new_path, regexp_replace(
            w.new_path, regexp_escape(r.old_text), replace(r.new_text, '\', '\\'), 'gi')) AS rewritten
        FROM rewriting w JOIN rules r ON r.turn = w.turn + 1
    )
),
moves AS MATERIALIZED (FROM rewriting WHERE turn = (SELECT count(*) FROM rules))
