"""DuckDB SQL equivalents of the queries in :mod:`tastemill.queries.stories`."""

from tastemill.queries.text_sql import build_pair_cosines_sql

_STORIES = """
    pages AS (
        SELECT page_id, feed_id, crawl_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS answer,
               coalesce(json_type(answer, '$.hits') = 'ARRAY', false) AS readable,
               CASE WHEN readable THEN json_extract(answer, '$.hits[*]') END AS hit_list,
               CASE WHEN readable THEN
                   coalesce((answer ->> 'nbHits')::BIGINT < coalesce((answer ->> 'hitsPerPage')::BIGINT, 1000), false)
               END AS is_last
        FROM story_pages
    ),
    hits AS (
        SELECT page_id, feed_id, crawl_id, fetched_at, position::INTEGER AS position,
               hit ->> 'title' AS title, hit ->> 'url' AS url, (hit ->> 'points')::BIGINT AS points,
               (hit ->> 'num_comments')::BIGINT AS num_comments, hit ->> 'author' AS author,
               (hit ->> 'created_at_i')::BIGINT AS created_at_i, hit ->> 'objectID' AS object_id,
               timezone('America/New_York', to_timestamp(created_at_i)) AS created
        FROM (
            SELECT page_id, feed_id, crawl_id, fetched_at, unnest(hit_list) AS hit,
                   unnest(range(len(hit_list))) AS position
            FROM pages
        )
    ),
    stories AS (
        SELECT *, count(*) OVER (PARTITION BY object_id) AS n_hits FROM hits WHERE object_id <> ''
        QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
    )"""

_CLEANED = f"""{_STORIES},
    cleaned AS (
        SELECT object_id, regexp_replace(title, '[,‑–—‘’“”…′]', '', 'g') AS title, url, points, num_comments, author,
               strftime(created, '%Y-%m-%d %H:%M:%S') AS created_at
        FROM stories
    )"""

STORY_HITS = f"""
    WITH {_STORIES}
    SELECT page_id, position, title, url, points, num_comments, author, created_at_i, object_id FROM hits
"""

EXPORT_STORIES_CSV = f"""
    WITH {_CLEANED}
    SELECT nullif(title, '') AS title, nullif(url, '') AS url, points, num_comments, nullif(author, '') AS author,
           created_at, object_id
    FROM cleaned
"""

STREAM_STORIES = f"WITH {_CLEANED} SELECT * FROM cleaned"

UPSERT_STORIES = f"""
    WITH {_STORIES}
    SELECT object_id, title, url, points, num_comments, author, created_at_i, page_id, n_hits FROM stories
"""

PAGE_BOUNDARIES = f"""
    WITH {_STORIES}
    SELECT page_id, crawl_id, readable, len(hit_list)::INTEGER AS n_hits, next_boundary, is_last
    FROM pages LEFT JOIN (SELECT page_id, min(created_at_i) AS next_boundary FROM hits GROUP BY ALL) USING (page_id)
"""

CRAWL_RESUME_POINTS = f"""
    WITH {_STORIES},
    crawls AS (
        SELECT crawl_id, count(*) AS n_pages, count(*) FILTER (NOT readable) AS n_failed,
               coalesce(bool_or(is_last), false) AS finished
        FROM pages GROUP BY crawl_id
    ),
    found AS (
        SELECT crawl_id, count(DISTINCT nullif(object_id, '')) AS n_stories, min(created_at_i) AS oldest
        FROM hits GROUP BY crawl_id
    )
    SELECT crawl_id, n_pages, n_failed, coalesce(n_stories, 0) AS n_stories, finished,
           CASE WHEN NOT finished THEN oldest END AS resume_second
    FROM crawls LEFT JOIN found USING (crawl_id)
"""

BOUNDARY_LOST_STORIES = f"""
    WITH {_STORIES}, ends AS (SELECT page_id, feed_id, crawl_id, min(created_at_i) AS boundary FROM hits GROUP BY ALL)
    SELECT e.crawl_id, h.object_id, min(boundary) AS boundary_second
    FROM ends e JOIN hits h ON h.feed_id = e.feed_id AND h.created_at_i = e.boundary
    WHERE h.object_id <> ''
      AND NOT EXISTS (SELECT 1 FROM hits own WHERE own.crawl_id = e.crawl_id AND own.object_id = h.object_id)
    GROUP BY ALL
"""

REPOST_TITLE_SIMILARITY = f"""
    WITH {_STORIES},
    reposts AS (
        SELECT object_id AS pair_id, url, first_value(object_id) OVER link AS original_id,
               title AS sentence_a, first_value(title) OVER link AS sentence_b
        FROM stories WHERE url <> '' AND created_at_i IS NOT NULL
        WINDOW link AS (PARTITION BY url ORDER BY created_at_i, object_id) QUALIFY row_number() OVER link > 1
    ),
    {build_pair_cosines_sql("reposts")}
    SELECT pair_id AS object_id, original_id, url, similarity FROM reposts JOIN cosines USING (pair_id)
"""

STREAM_STORY_DAILY_COUNTS = f"""
    WITH {_STORIES}
    SELECT created::DATE AS day, count(DISTINCT object_id) AS n_stories, count(*) AS n_hits
    FROM hits WHERE object_id <> '' AND created IS NOT NULL GROUP BY day
"""

FOLLOW_PAGE_FILES = f"""
    WITH {_STORIES},
    fetched AS (
        SELECT feed_id, count(*) AS n_pages, count(*) FILTER (NOT readable) AS n_failed,
               count(DISTINCT crawl_id) AS n_crawls, count(DISTINCT crawl_id) FILTER (is_last) AS n_finished
        FROM pages GROUP BY feed_id
    ),
    found AS (
        SELECT feed_id, count(*) AS n_hits, count(DISTINCT nullif(object_id, '')) AS n_stories,
               min(created_at_i) AS oldest_second, max(created_at_i) AS newest_second
        FROM hits GROUP BY feed_id
    )
    SELECT fetched.*, coalesce(n_hits, 0) AS n_hits, coalesce(n_stories, 0) AS n_stories, oldest_second, newest_second
    FROM fetched LEFT JOIN found USING (feed_id)
"""
