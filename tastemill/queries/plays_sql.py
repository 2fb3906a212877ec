"""DuckDB SQL equivalents of the queries in :mod:`tastemill.queries.plays`."""

from tastemill.queries.inputs_sql import PAIRS, TITLES, TRIPLET_LINES

_LINE_COUNTS = """
    count(*) FILTER (status = 'ok') AS n_valid, count(*) FILTER (plays >= 5) AS n_ge_5,
    count(*) FILTER (plays >= 10) AS n_ge_10, count(*) FILTER (status <> 'ok') AS n_rejected"""

_INDEXES = """
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx, dense_rank() OVER (ORDER BY song_id) - 1 AS song_idx"""

_IDS = f"""{PAIRS},
    ids AS (
        SELECT 'user' AS side, user_id AS raw_id, min(delivery) AS first_delivery FROM complete GROUP BY user_id
        UNION ALL SELECT 'song', song_id, min(delivery) FROM complete GROUP BY song_id
    )"""

SCAN_TRIPLET_LINES = f"WITH {TRIPLET_LINES} SELECT line_id, status, user_id, song_id, plays FROM play_lines"

PLAY_THRESHOLD_COUNTS = (
    f"WITH {TRIPLET_LINES} SELECT {_LINE_COUNTS} FROM play_lines WHERE NOT is_csv"
)

STREAM_PLAY_THRESHOLDS = f"WITH {TRIPLET_LINES} SELECT file_name, {_LINE_COUNTS} FROM play_lines GROUP BY file_name"

ENCODE_TRIPLET_FILES = f"""
    WITH {TRIPLET_LINES}
    SELECT user_idx, user_id, song_id, plays, song_idx
    FROM (SELECT *, {_INDEXES} FROM play_lines WHERE status = 'ok' AND NOT is_csv)
"""

ENCODE_COMMA_SUBSET = f"""
    WITH {TRIPLET_LINES}, indexed AS (SELECT text, {_INDEXES} FROM play_lines WHERE status = 'ok' AND is_csv)
    SELECT 'user' AS side, user_idx AS idx, text AS line FROM indexed
    UNION ALL SELECT 'song', song_idx, text FROM indexed
"""

EXPORT_ENCODED_TEXT = f"""
    WITH indexed AS (
        SELECT *, {_INDEXES} FROM triplets
        WHERE regexp_full_match(user_id, '[A-Za-z0-9]+') AND regexp_full_match(song_id, '[A-Za-z0-9]+')
          AND plays BETWEEN 0 AND 999999999
    )
    SELECT 'triplets' AS output,
           printf('((%d, ''%s,%s,%d''), %d)', user_idx, user_id, song_id, plays, song_idx) AS line
    FROM indexed
    UNION ALL SELECT DISTINCT 'mapping', printf('(''%s'', %d)', song_id, song_idx) FROM indexed
"""

ID_DICTIONARIES = f"""
    WITH {_IDS} SELECT side, raw_id, row_number() OVER (PARTITION BY side ORDER BY raw_id) - 1 AS idx FROM ids
"""

EXTEND_ID_DICTIONARIES = f"""
    WITH {_IDS}
    SELECT side, raw_id, row_number() OVER (PARTITION BY side ORDER BY first_delivery, raw_id) - 1 AS idx,
           first_delivery
    FROM ids
"""

UPSERT_PLAY_TOTALS = f"""
    WITH {PAIRS}
    SELECT user_id, song_id, sum(plays)::BIGINT AS plays, (sum(plays) >= 3)::INTEGER AS preference,
           min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM complete GROUP BY user_id, song_id
"""

POSITIVE_PREFERENCES = f"WITH {PAIRS} SELECT * FROM pairs WHERE plays >= 3"

STREAM_NEW_PREFERENCES = f"""
    WITH {PAIRS} SELECT user_id, song_id FROM complete WHERE plays >= 1 GROUP BY ALL HAVING sum(plays) >= 3
"""

PLAY_COUNT_DISTRIBUTION = f"""
    WITH {PAIRS}
    SELECT t.plays, count(*) FILTER (p.plays = t.plays) AS n_pairs, count(*) AS n_pairs_at_least,
           count(DISTINCT user_id) AS n_users_at_least, count(DISTINCT song_id) AS n_songs_at_least,
           count(*) / (SELECT count(*) FROM pairs) AS share_at_least
    FROM (SELECT DISTINCT plays FROM pairs) t JOIN pairs p ON p.plays >= t.plays
    GROUP BY t.plays
"""

TOP_SONGS_BY_FANS = f"""
    WITH {PAIRS}, {TITLES},
    songs AS (
        SELECT song_id, count(*) FILTER (plays >= 3) AS n_fans, count(*) AS n_listeners, sum(plays)::BIGINT AS plays
        FROM pairs GROUP BY song_id
    ),
    named AS (SELECT song_id, first(title ORDER BY track_id, title) AS title FROM tracks GROUP BY song_id)
    SELECT row_number() OVER (ORDER BY n_fans DESC, song_id)::INTEGER AS rank, song_id,
           coalesce(title, 'None') AS title, n_fans, n_listeners, plays
    FROM songs LEFT JOIN named USING (song_id) QUALIFY rank <= 20
"""
