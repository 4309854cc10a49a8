SELECT max(id) AS end_id FROM ($expired_readings)
