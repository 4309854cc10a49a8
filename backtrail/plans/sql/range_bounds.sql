SELECT min(id) AS begin_id, max(id) AS end_id FROM counter_samples WHERE id <= ($highest_expired_id)
