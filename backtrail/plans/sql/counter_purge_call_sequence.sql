WITH RECURSIVE $purge_calls,
numbered AS MATERIALIZED (SELECT id, tick, row_number() OVER (ORDER BY id) AS place FROM counter_samples),
progress AS (
    SELECT 0::BIGINT AS turn, 0::BIGINT AS gone, NULL::BIGINT AS end_place, 0::BIGINT AS deleted
    UNION ALL
    SELECT turn, gone, end_place, if(end_place - gone > 1, least(end_place - gone, budget), 0)
    FROM (
        SELECT c.turn, c.budget, p.gone + p.deleted AS gone,
            max(place) FILTER (place > p.gone + p.deleted AND NOT rejected) AS end_place
        FROM progress p
        JOIN purge_calls c ON c.turn = p.turn + 1
        LEFT JOIN numbered ON tick <= cutoff_tick
        GROUP BY ALL
    )
)
SELECT purge_id, rejected, if(end_place IS NULL, NULL, b.id) AS begin_id, e.id AS end_id,
    deleted AS records_deleted, (SELECT count(*) FROM numbered) - gone - deleted AS rows_left
FROM progress JOIN purge_calls USING (turn)
LEFT JOIN numbered b ON b.place = gone + 1
LEFT JOIN numbered e ON e.place = end_place
