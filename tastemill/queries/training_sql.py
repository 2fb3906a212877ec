"""DuckDB SQL equivalents of the :mod:`tastemill.queries.training` queries that do not fit a model."""

from tastemill.queries.inputs_sql import RATINGS

ENCODED_RATINGS = f"WITH {RATINGS} SELECT * FROM ratings"

SPLIT_RATINGS = f"WITH {RATINGS} SELECT * FROM split"

RATING_STATS = f"""
    WITH {RATINGS}
    SELECT (SELECT count(*) FROM encoded_lines) AS n_lines,
           (SELECT count(*) FROM encoded_lines) - (SELECT count(*) FROM rating_lines) AS n_rejected,
           count(*) AS n_ratings, count(DISTINCT user_idx) AS n_users, count(DISTINCT song_idx) AS n_songs,
           count(*) FILTER (preference = 1) AS n_positive,
           n_users - count(DISTINCT user_idx) FILTER (preference = 1) AS n_users_without_positive,
           n_songs - count(DISTINCT song_idx) FILTER (preference = 1) AS n_songs_without_positive
    FROM ratings
"""

SPLIT_SIZES = f"""WITH {RATINGS}
    SELECT count(*) FILTER (set_name = 'training') AS n_training,
           count(*) FILTER (set_name = 'validation') AS n_validation,
           count(*) FILTER (set_name = 'test') AS n_test
    FROM split"""

COLD_START_COVERAGE = f"""
    WITH {RATINGS},
    marked AS (
        SELECT set_name, user_idx IN (SELECT user_idx FROM split WHERE set_name = 'training') AS has_user,
               song_idx IN (SELECT song_idx FROM split WHERE set_name = 'training') AS has_song
        FROM split
    )
    SELECT set_name, count(has_user) AS n_ratings, count(*) FILTER (has_user AND has_song) AS n_known,
           count(*) FILTER (NOT has_user AND has_song) AS n_new_user,
           count(*) FILTER (has_user AND NOT has_song) AS n_new_song,
           count(*) FILTER (NOT has_user AND NOT has_song) AS n_new_both
    FROM (VALUES ('validation'), ('test')) sets(set_name) LEFT JOIN marked USING (set_name)
    GROUP BY set_name
"""
