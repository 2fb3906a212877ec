"""DuckDB common table expressions (CTEs) shared by multiple SQL queries."""

WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"
TERM_PATTERN = r"'[\p{L}\p{N}_]{2,}'"

TRIPLET_LINES = f"""
    split_lines AS (
        SELECT line_id, file_name, trim(line, {WHITESPACE}) AS text, ends_with(file_name, '.csv') AS is_csv,
               string_split(text, CASE WHEN is_csv THEN ',' ELSE chr(9) END) AS f
        FROM triplet_lines
    ),
    play_lines AS (
        SELECT line_id, file_name, is_csv, text,
               CASE WHEN coalesce(text, '') = '' THEN 'blank'
                    WHEN len(f) <> 3 THEN 'field_count'
                    WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
                    WHEN NOT regexp_full_match(f[3], '[0-9]{{1,9}}') THEN 'bad_count'
                    ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN f[1] END AS user_id,
               CASE WHEN status = 'ok' THEN f[2] END AS song_id,
               CASE WHEN status = 'ok' THEN try_cast(f[3] AS INTEGER) END AS plays
        FROM split_lines
    )"""

PAIRS = """
    complete AS (SELECT * FROM triplets WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays IS NOT NULL),
    pairs AS (SELECT user_id, song_id, sum(plays)::BIGINT AS plays, count(*) AS n_rows FROM complete GROUP BY ALL)"""

RATINGS = r"""
    rating_lines AS (
        SELECT try_cast(f[1] AS BIGINT) AS user_idx, try_cast(f[5] AS BIGINT) AS song_idx,
               try_cast(f[4] AS INTEGER) AS plays
        FROM (SELECT regexp_split_to_array(translate(line, '() ''', ''), ',|\\t') AS f FROM encoded_lines)
        WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[5], '[0-9]{1,18}')
          AND regexp_full_match(f[4], '[0-9]{1,9}')
    ),
    ratings AS (
        SELECT user_idx, song_idx, sum(plays)::BIGINT AS plays, (sum(plays) >= 3)::INTEGER AS preference
        FROM rating_lines GROUP BY user_idx, song_idx
    ),
    split AS (
        SELECT * EXCLUDE (tenth),
               CASE WHEN tenth < 6 THEN 'training' WHEN tenth < 8 THEN 'validation' ELSE 'test' END AS set_name
        FROM (SELECT *, ('0x' || md5(user_idx || '|' || song_idx)[1:8])::BIGINT % 10 AS tenth FROM ratings)
    )"""

TITLES = f"""
    tracks AS (
        SELECT f[1] AS track_id, f[2] AS song_id, f[3] AS artist, f[4] AS title
        FROM (SELECT string_split(trim(line, {WHITESPACE}), '<SEP>') AS f FROM track_lines)
        WHERE len(f) >= 4 AND f[2] <> ''
    ),
    mapping AS (
        SELECT f[1] AS song_id, try_cast(f[2] AS BIGINT) AS song_idx, count(*) AS n_lines
        FROM (SELECT string_split(translate(line, '() ''', ''), ',') AS f FROM mapping_lines)
        WHERE f[1] <> '' AND regexp_full_match(f[2], '[0-9]{{1,18}}')
        GROUP BY ALL
    ),
    titles AS (
        SELECT song_idx, first(title ORDER BY track_id, title) AS title
        FROM mapping JOIN tracks USING (song_id) GROUP BY song_idx
    )"""

TERMS = f"""
    post_terms AS (
        SELECT post_id, term, count(*) AS n
        FROM (SELECT post_id, unnest(regexp_extract_all(lower(body), {TERM_PATTERN})) AS term FROM posts)
        WHERE term NOT IN (SELECT word FROM stop_words)
        GROUP BY ALL
    )"""


def tfidf(fitted_on: str = "posts") -> str:
    """Build the TF-IDF CTEs.

    ``statistics``, ``vocabulary`` and the category ``centres`` are fitted on the ``fitted_on`` posts, while
    ``weights`` covers all posts.
    """
    return f"""{TERMS},
    fitted AS (SELECT * FROM {fitted_on}),
    statistics AS (
        SELECT term, count(*) AS df, sum(n)::BIGINT AS occurrences,
               ln((1 + (SELECT count(*) FROM fitted)) / (1 + count(*))) + 1 AS idf
        FROM post_terms SEMI JOIN fitted USING (post_id) GROUP BY term
    ),
    vocabulary AS (
        SELECT * FROM statistics WHERE df >= 2 AND 2 * df <= (SELECT count(*) FROM fitted)
        ORDER BY occurrences DESC, term LIMIT 10000
    ),
    weights AS (
        SELECT post_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY post_id)) AS weight
        FROM post_terms JOIN vocabulary USING (term)
    ),
    categories AS (SELECT category, count(*) AS size FROM fitted WHERE category IS NOT NULL GROUP BY category),
    centres AS (
        SELECT category, term, sum(weight) / size AS weight
        FROM weights JOIN fitted USING (post_id) JOIN categories USING (category) GROUP BY category, term, size
    )"""
