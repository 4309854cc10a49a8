WITH RECURSIVE $moves,
changes AS (
    SELECT done.turn, old_path FROM rewriting done JOIN rewriting before USING (old_path)
    WHERE done.turn = before.turn + 1 AND done.new_path <> before.new_path
)
SELECT rule_id, count(old_path) AS files_changed, min(old_path) AS first_path
FROM rules LEFT JOIN (FROM changes JOIN backup_media ON physical_device_name = old_path) USING (turn)
GROUP BY rule_id
