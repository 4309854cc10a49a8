id, tick, database_name, object_name, counter_name, counter_value
