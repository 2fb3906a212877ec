"""DuckDB SQL equivalents of the queries in :mod:`tastemill.queries.serving`, using brute-force top-k search."""

from tastemill.queries.inputs_sql import RATINGS, TITLES


def _build_scoring_sql(table: str) -> str:
    return f"""(
        SELECT r.*, list_dot_product(u.features, s.features) AS score
        FROM {table} r LEFT JOIN user_factors u USING (user_idx) LEFT JOIN song_factors s USING (song_idx)
    )"""


def _build_recommendations_sql(users: str, songs: str, played_pairs: str) -> str:
    return f"""
    candidates AS (
        SELECT user_idx, song_idx, list_dot_product(u.features, s.features) AS score FROM {users} u, {songs} s
    ),
    lists AS (
        SELECT user_idx, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, song_idx)::INTEGER AS rank,
               song_idx, score
        FROM candidates ANTI JOIN {played_pairs} USING (user_idx, song_idx) QUALIFY rank <= 20
    )"""


_TARGETS = f"""{RATINGS},
    targets AS (
        SELECT mode, r.*, CASE mode WHEN 'binary' THEN preference ELSE plays END AS target
        FROM (VALUES ('binary'), ('count')) modes(mode) LEFT JOIN {_build_scoring_sql("split")} r ON true
    )"""

_REQUESTED_RECOMMENDATIONS = f"""{TITLES},
    listeners AS (SELECT * FROM user_factors SEMI JOIN profile_plays USING (user_idx)),
    titled AS (SELECT * FROM song_factors SEMI JOIN titles USING (song_idx)),
    {_build_recommendations_sql("listeners", "titled", "profile_plays")}"""

SCAN_TRACK_LINES = f"WITH {TITLES} SELECT * FROM tracks"

SCAN_SONG_MAPPING = f"WITH {TITLES} SELECT * FROM mapping"

SONG_TITLES = f"WITH {TITLES} SELECT * FROM titles"

PLAYED_TITLES = f"""
    WITH {RATINGS}, {TITLES}
    SELECT user_idx, song_idx, plays, coalesce(t.title, 'None') AS title, t.title IS NOT NULL AS has_title
    FROM ratings LEFT JOIN titles t USING (song_idx)
"""

AUDIT_MODEL_INPUTS = f"""
    WITH {RATINGS}, {TITLES}
    SELECT 'user_without_vector' AS finding, user_idx AS idx FROM ratings ANTI JOIN user_factors USING (user_idx)
    UNION SELECT 'song_without_vector', song_idx FROM ratings ANTI JOIN song_factors USING (song_idx)
    UNION SELECT 'song_without_title', song_idx FROM song_factors ANTI JOIN titles USING (song_idx)
    UNION SELECT 'index_with_several_songs', song_idx FROM mapping GROUP BY song_idx HAVING count(*) > 1
    UNION SELECT 'song_with_several_indexes', song_idx FROM mapping QUALIFY count(*) OVER (PARTITION BY song_id) > 1
"""

SCORE_RATED_PAIRS = f"""
    WITH {RATINGS}
    SELECT user_idx, song_idx, preference, score, score - preference AS error
    FROM {_build_scoring_sql("ratings")} WHERE score IS NOT NULL
"""

SAVED_MODEL_RMSE = f"""
    WITH {_TARGETS}
    SELECT mode, count(target) AS n_ratings, count(score) AS n_scored,
           sqrt(coalesce(sum(pow(score - target, 2)), 0) / nullif(n_ratings, 0)) AS rmse_all_rows,
           sqrt(avg(pow(score - target, 2))) AS rmse_matched
    FROM targets GROUP BY mode
"""

MEAN_BASELINE_IMPROVEMENT = f"""
    WITH {_TARGETS},
    meaned AS (SELECT *, avg(target) FILTER (set_name <> 'test') OVER (PARTITION BY mode) AS mean FROM targets)
    SELECT mode, count(*) FILTER (set_name = 'test') AS n_test, any_value(mean) AS mean_target,
           sqrt(avg(pow(mean - target, 2)) FILTER (set_name = 'test')) AS baseline_rmse,
           sqrt(avg(coalesce(pow(score - target, 2), 0)) FILTER (set_name = 'test')) AS model_rmse,
           100 * (baseline_rmse - model_rmse) / nullif(baseline_rmse, 0) AS improvement_pct
    FROM meaned GROUP BY mode
"""

STREAM_MODEL_ERROR = f"""
    WITH {RATINGS}
    SELECT song_idx, count(*) AS n_lines, count(score) AS n_scored,
           sqrt(avg(pow(score - (plays >= 3)::INTEGER, 2))) AS rmse_matched
    FROM {_build_scoring_sql("rating_lines")} GROUP BY song_idx
"""

TOP20_HIT_RATE = f"""
    WITH {RATINGS},
    seen AS (SELECT * FROM split WHERE set_name <> 'test'),
    {_build_recommendations_sql("user_factors", "song_factors", "seen")},
    judged AS (
        SELECT count(*) AS n_relevant, count(rank) AS hits
        FROM split SEMI JOIN user_factors USING (user_idx) LEFT JOIN lists USING (user_idx, song_idx)
        WHERE set_name = 'test' AND preference = 1 GROUP BY user_idx
    )
    SELECT count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg((hits > 0)::INTEGER) AS hit_rate,
           avg(hits) / 20 AS precision_at_20, avg(hits / n_relevant) AS recall_at_20
    FROM judged
"""

UNSEEN_CANDIDATES = f"""
    WITH {TITLES}
    SELECT user_idx, titles.song_idx
    FROM (SELECT DISTINCT user_idx FROM profile_plays WHERE user_idx IS NOT NULL), titles
    EXCEPT SELECT user_idx, song_idx FROM profile_plays
"""

RECOMMEND_FROM_SAVED_MODEL = f"""
    WITH {_REQUESTED_RECOMMENDATIONS} SELECT user_idx, rank, song_idx, title, score FROM lists JOIN titles USING (song_idx)
"""

RECOMMENDATION_REPORT = f"""
    WITH {_REQUESTED_RECOMMENDATIONS},
    lines(user_idx, section, place, line) AS (
        SELECT DISTINCT user_idx, 1, 0, 'UserId ' || user_idx || ''' s play records: ' FROM profile_plays
        UNION ALL
        SELECT user_idx, 2, song_idx,
               '"' || coalesce(title, 'None') || '" is played ' || coalesce(sum(plays), 0) || ' times'
        FROM profile_plays LEFT JOIN titles USING (song_idx) WHERE song_idx IS NOT NULL
        GROUP BY user_idx, song_idx, title
        UNION ALL
        SELECT DISTINCT user_idx, 3, 0, 'Songs recommended for userid ' || user_idx || ':' FROM profile_plays
        UNION ALL
        SELECT user_idx, 4, rank, lpad(rank::VARCHAR, 2, ' ') || ': ' || title FROM lists JOIN titles USING (song_idx)
    )
    SELECT user_idx, row_number() OVER (PARTITION BY user_idx ORDER BY section, place)::INTEGER AS line_no, line
    FROM lines WHERE user_idx IS NOT NULL
"""

PUBLISH_LISTENER_REPORTS = f"""
    WITH profile_plays AS (WITH {RATINGS} SELECT user_idx, song_idx, plays FROM ratings)
    SELECT row_number() OVER (ORDER BY user_idx, line_no) AS position, translate(line, chr(13) || chr(10), '  ') AS line
    FROM ({RECOMMENDATION_REPORT})
"""

RECOMMEND_ALL_USERS = f"""WITH {RATINGS}, {_build_recommendations_sql("user_factors", "song_factors", "ratings")} SELECT * FROM lists"""

SIMILAR_SONGS = """
    WITH songs AS (SELECT * FROM song_factors WHERE list_max(features) <> 0 OR list_min(features) <> 0),
    cosines AS (
        SELECT a.song_idx, b.song_idx AS other_idx, list_cosine_similarity(a.features, b.features) AS similarity
        FROM songs a JOIN songs b ON a.song_idx <> b.song_idx
    )
    SELECT song_idx,
           row_number() OVER (PARTITION BY song_idx ORDER BY round(similarity, 9) DESC, other_idx)::INTEGER AS rank,
           other_idx, similarity
    FROM cosines QUALIFY rank <= 10
"""
