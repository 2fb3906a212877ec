"""DuckDB SQL equivalents of the deterministic, non-iterative queries in :mod:`tastemill.queries.clusters`."""

from tastemill.queries.inputs_sql import tfidf

_VALID_VECTORS = """
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
    )"""

_ASSIGNED = f"""{_VALID_VECTORS},
    entries AS (SELECT vec_id, label, unnest(range(64))::INTEGER AS dim, unnest(vector) AS value FROM usable),
    starts AS (SELECT label AS cluster, dim, avg(value) AS start FROM entries WHERE label IS NOT NULL GROUP BY ALL),
    assigned AS (
        SELECT vec_id, label, cluster, sum(pow(value - start, 2)) AS squared_distance
        FROM entries JOIN starts USING (dim) GROUP BY vec_id, label, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY round(squared_distance, 9), cluster) = 1
    )"""

# Compute each label's size and mean silhouette from a pairwise ``distances`` CTE that excludes self-pairs.
_SILHOUETTES = """
    sides AS (
        SELECT label, min(mean) FILTER (label = other_label) AS a, min(mean) FILTER (label <> other_label) AS b
        FROM (SELECT id, label, other_label, avg(distance) AS mean FROM distances GROUP BY ALL) GROUP BY id, label
    ),
    silhouettes AS (
        SELECT label, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette FROM sides WHERE b IS NOT NULL
    ),
    summary AS (
        SELECT label, count(*) AS size, avg(silhouette) AS silhouette,
               (SELECT avg(silhouette) FROM silhouettes) AS overall_silhouette
        FROM silhouettes GROUP BY label
    )"""

ASSIGN_NEAREST_CENTRE = f"WITH {_ASSIGNED} SELECT * FROM assigned"

LLOYD_UPDATE = f"""
    WITH {_ASSIGNED}
    SELECT cluster, dim, coalesce(avg(value), start) AS value, count(value) AS n_members
    FROM starts LEFT JOIN (assigned JOIN entries USING (vec_id)) USING (cluster, dim) GROUP BY cluster, dim, start
"""

CLUSTER_AGREEMENT = f"""
    WITH {_ASSIGNED},
    counted AS (
        SELECT count(*) OVER () AS n, count(*) OVER (PARTITION BY label) AS in_label,
               count(*) OVER (PARTITION BY cluster) AS in_cluster,
               count(*) OVER (PARTITION BY label, cluster) AS in_both
        FROM assigned WHERE label IS NOT NULL
    ),
    sums AS (
        SELECT count(*) AS n, avg(ln(n / in_label)) AS label_entropy, avg(ln(n / in_cluster)) AS cluster_entropy,
               avg(ln(n * in_both / (in_label * in_cluster))) AS information, sum(n - 1) / 2 AS t,
               sum(in_label - 1) / 2 AS a, sum(in_cluster - 1) / 2 AS b, sum(in_both - 1) / 2 AS s
        FROM counted
    )
    SELECT n, coalesce(information / nullif(label_entropy, 0), 1) AS homogeneity,
           coalesce(information / nullif(cluster_entropy, 0), 1) AS completeness,
           coalesce(2 * homogeneity * completeness / nullif(homogeneity + completeness, 0), 0) AS v_measure,
           coalesce((s - a * b / nullif(t, 0)) / nullif((a + b) / 2 - a * b / nullif(t, 0), 0), 1) AS adjusted_rand
    FROM sums
"""

SILHOUETTE_SQUARED = f"""
    WITH {_VALID_VECTORS},
    distances AS (
        SELECT a.vec_id AS id, a.label, b.label AS other_label, pow(list_distance(a.vector, b.vector), 2) AS distance
        FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.label IS NOT NULL AND b.label IS NOT NULL
    ),
    {_SILHOUETTES}
    SELECT label, size AS n_vectors, silhouette AS label_silhouette, overall_silhouette FROM summary
"""

SILHOUETTE_SAMPLED = f"""
    WITH {tfidf()},
    drawn AS (
        SELECT post_id, category, (post_id IN (SELECT post_id FROM weights))::INTEGER AS length
        FROM posts WHERE category IS NOT NULL ORDER BY md5(post_id::VARCHAR) LIMIT 1000
    ),
    drawn_weights AS (SELECT * FROM weights SEMI JOIN drawn USING (post_id)),
    products AS (
        SELECT a.post_id AS id, b.post_id AS other_id, sum(a.weight * b.weight) AS product
        FROM drawn_weights a JOIN drawn_weights b USING (term) GROUP BY ALL
    ),
    distances AS (
        SELECT a.post_id AS id, a.category AS label, b.category AS other_label,
               sqrt(greatest(round(a.length + b.length - 2 * coalesce(product, 0), 13), 0)) AS distance
        FROM drawn a JOIN drawn b ON a.post_id <> b.post_id
        LEFT JOIN products p ON p.id = a.post_id AND p.other_id = b.post_id
    ),
    {_SILHOUETTES}
    SELECT label AS category, size AS n_sampled, silhouette AS category_silhouette, overall_silhouette FROM summary
"""

STREAM_ASSIGN_POSTS = f"""
    WITH {tfidf(fitted_on="posts WHERE corpus_set = 'train'")},
    lengths AS (
        SELECT category AS cluster, coalesce(sum(weight * weight), 0) AS length
        FROM categories LEFT JOIN centres USING (category) GROUP BY category
    ),
    products AS (
        SELECT post_id, category AS cluster, sum(w.weight * c.weight) AS product
        FROM weights w JOIN centres c USING (term) GROUP BY ALL
    ),
    distances AS (
        SELECT post_id, cluster,
               (post_id IN (SELECT post_id FROM weights))::INTEGER + length - 2 * coalesce(product, 0)
                   AS squared_distance
        FROM (posts CROSS JOIN lengths) LEFT JOIN products USING (post_id, cluster)
    )
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY round(squared_distance, 9), cluster) = 1
"""
