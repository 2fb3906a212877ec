"""DuckDB SQL equivalents of :mod:`tastemill.queries.text`. Similarities are computed by brute force."""

from tastemill.queries.inputs_sql import TERM_PATTERN, TERMS, tfidf


def build_pair_cosines_sql(pairs_table: str) -> str:
    """Build the ``cosines`` CTE: the cosine similarity of ``sentence_a`` and ``sentence_b`` per ``pair_id``."""
    return f"""
    pair_terms AS (
        SELECT pair_id, sum(a) AS a, sum(b) AS b, CASE WHEN sum(a) * sum(b) > 0 THEN 1 ELSE 1 + ln(1.5) END AS idf
        FROM (
            SELECT pair_id, unnest(regexp_extract_all(lower(sentence_a), {TERM_PATTERN})) AS term, 1 AS a, 0 AS b FROM {pairs_table}
            UNION ALL SELECT pair_id, unnest(regexp_extract_all(lower(sentence_b), {TERM_PATTERN})), 0, 1 FROM {pairs_table}
        )
        GROUP BY pair_id, term
    ),
    cosines AS (
        SELECT pair_id,
               CASE WHEN sentence_a IS NULL OR sentence_b IS NULL THEN NULL
                    WHEN sum(a * b) = 0 THEN 0
                    ELSE sum(a * b) / sqrt(sum(pow(a * idf, 2)) * sum(pow(b * idf, 2))) END AS similarity
        FROM {pairs_table} LEFT JOIN pair_terms USING (pair_id) GROUP BY pair_id, sentence_a, sentence_b
    )"""


_BUCKETS = f"""{TERMS},
    buckets AS (
        SELECT post_id, (('0x' || md5(term)[1:8])::BIGINT % 10000)::INTEGER AS bucket,
               sum(CASE WHEN ('0x' || md5(term)[9])::INTEGER % 2 = 0 THEN n ELSE -n END) AS total
        FROM post_terms GROUP BY ALL HAVING total <> 0
    )"""

_UNIT_WEIGHT = "total / sqrt(sum(total * total) OVER (PARTITION BY post_id)) AS weight"

_SIMILARITIES = f"""{tfidf()},
    similarities AS (
        SELECT a.post_id, b.post_id AS other_id, sum(a.weight * b.weight) AS similarity
        FROM weights a JOIN weights b ON a.term = b.term AND a.post_id <> b.post_id GROUP BY ALL
    )"""

LOAD_CORPUS_CATEGORIES = """
    SELECT post_id, category, (dense_rank() OVER (ORDER BY category) - 1)::INTEGER AS label, body
    FROM posts WHERE category IN ('lore.tides', 'lore.omens', 'craft.lenses', 'field.comets')
"""

CORPUS_STATS = f"""
    WITH {tfidf()}
    SELECT count(*) AS n_posts, count(DISTINCT category) AS n_categories,
           (SELECT count(*) FROM statistics) AS n_terms, (SELECT count(*) FROM vocabulary) AS n_features,
           (SELECT count(*) FROM weights) AS n_nonzero,
           count(*) - (SELECT count(DISTINCT post_id) FROM weights) AS n_empty_posts
    FROM posts
"""

TERM_COUNTS = f"WITH {TERMS} SELECT * FROM post_terms"

STREAM_DOCUMENT_FREQUENCIES = f"WITH {tfidf()} SELECT * FROM statistics"

SELECT_VOCABULARY = f"""
    WITH {tfidf()}
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS feature_idx, df, occurrences, idf FROM vocabulary
"""

TFIDF_WEIGHTS = f"WITH {tfidf()} SELECT * FROM weights"

TF_WEIGHTS = f"""
    WITH {tfidf()}
    SELECT post_id, term, {_UNIT_WEIGHT} FROM (SELECT *, n AS total FROM post_terms JOIN vocabulary USING (term))
"""

HASHED_FEATURES = f"WITH {_BUCKETS} SELECT post_id, bucket, {_UNIT_WEIGHT} FROM buckets"

HASHED_TFIDF = f"""
    WITH {_BUCKETS},
    weighted AS (
        SELECT post_id, bucket,
               abs(total) * (ln((1 + (SELECT count(*) FROM posts)) / (1 + count(*) OVER (PARTITION BY bucket))) + 1)
                   AS total
        FROM buckets
    )
    SELECT post_id, bucket, {_UNIT_WEIGHT} FROM weighted
"""

TOP_TERMS_PER_CATEGORY = f"""
    WITH {tfidf()}
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(weight, 9) DESC, term)::INTEGER AS rank,
           term, weight
    FROM centres QUALIFY rank <= 10
"""

COMPARE_SENTENCE_PAIRS = (
    f"""WITH {build_pair_cosines_sql("sentence_pairs")} SELECT * FROM cosines"""
)

SIMILAR_POST_PAIRS = f"""
    WITH {_SIMILARITIES}
    SELECT post_id AS post_a, other_id AS post_b, similarity
    FROM similarities WHERE post_id < other_id AND round(similarity, 9) >= 0.5
"""

NEAREST_POSTS = f"""
    WITH {_SIMILARITIES}
    SELECT post_id,
           row_number() OVER (PARTITION BY post_id ORDER BY round(similarity, 9) DESC, other_id)::INTEGER AS rank,
           other_id, similarity
    FROM similarities QUALIFY rank <= 5
"""
