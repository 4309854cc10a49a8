WITH deleted AS (
    SELECT id FROM counter_samples
    WHERE id <= (SELECT max(id) FROM counter_samples WHERE tick <= epoch(TIMESTAMP '2024-01-10'))
    QUALIFY count(*) OVER () > 1
)
FROM counter_samples ANTI JOIN deleted USING (id)
