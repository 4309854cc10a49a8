"""Reference DuckDB SQL queries for the corpus jobs. They are not designed to scale."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word,
        lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 3) OVER onward IS NOT NULL
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(run) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, size AS n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
),
runs AS (
    SELECT doc_id, unnest([{'place': n, 'run': words[n:n + size - 1]}
        FOR n IN range(1, len(words) - size + 2)], max_depth := 2)
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::TEXT) AS items
    FROM (SELECT *, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

_ASSIGNMENT_CTE = """
assigned{n} AS MATERIALIZED (
    SELECT vec_id, point, cluster, centroid,
        list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)]) AS d
    FROM points, centroids{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d, cluster) = 1
)"""

_CENTROID_UPDATE_CTE = """
centroids{next} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids{n} LEFT JOIN (
        SELECT cluster, list(x ORDER BY i) AS mean
        FROM (
            SELECT cluster, i, floor(sum(point[i]) / count(*))::BIGINT AS x
            FROM assigned{n}, range(1, 65) places(i) GROUP BY cluster, i
        ) GROUP BY cluster
    ) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids0 AS (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, point AS centroid
    FROM points QUALIFY cluster < 40
),
{"".join(f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE},".format(n=n, next=n + 1) for n in range(5))}
{_ASSIGNMENT_CTE.format(n=5)}
SELECT vec_id, cluster::INT AS cluster, d::BIGINT AS distance,
    (sum(d) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(d) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned5
"""
