WITH RECURSIVE $moves
SELECT p.* REPLACE (new_path AS physical_file_name)
FROM ($restore_plan) p JOIN moves ON old_path = p.physical_file_name
