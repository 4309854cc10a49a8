WITH RECURSIVE $catalog, $chains,
expected AS (
    SELECT backup_set_id, db,
        unnest(generate_series(first_family_number, last_family_number)) AS family_sequence_number
    FROM usable
),
found AS (SELECT DISTINCT backup_set_id, family_sequence_number, true AS there FROM usable_files)
SELECT backup_set_id, db, count(*)::INTEGER AS families_expected,
    count(there)::INTEGER AS families_found,
    (min(family_sequence_number) FILTER (there IS NULL))::INTEGER AS first_missing_family,
    backup_set_id IN (SELECT backup_set_id FROM planned) AS in_plan
FROM expected LEFT JOIN found USING (backup_set_id, family_sequence_number)
GROUP BY backup_set_id, db HAVING count(there) < count(*)
