WITH $readings
SELECT id, first_value(id) OVER newest AS kept_id,
    counter_value IS DISTINCT FROM first_value(counter_value) OVER newest AS value_changed
FROM readings WHERE db IS NOT NULL AND object_name IS NOT NULL AND tick IS NOT NULL
WINDOW newest AS (PARTITION BY db, object_name, counter_name, tick ORDER BY id DESC)
QUALIFY id <> kept_id
