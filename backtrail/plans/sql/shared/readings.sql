readings AS (
    SELECT *, lower(rtrim(database_name, ' ')) AS db,
        make_timestamp(tick * 1000000)::DATE AS sample_day,
        if(isfinite(counter_value), counter_value, NULL) AS finite_value
    FROM counter_samples
),
id_range AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY id) AS place FROM readings
    WHERE id <= (SELECT max(id) FROM readings WHERE tick <= $last_expired_tick)
    QUALIFY count(*) OVER () > 1
)
