"""Extract stories from the raw responses of a paginated search."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    trim,
    when,
)

from tastemill.functions.evaluation import once
from tastemill.functions.text import pairwise_tfidf_cosine
from tastemill.functions.times import to_local_timestamp
from tastemill.operators.joins import lookup
from tastemill.sources.records import OK, accepted, get_rejected_rows
from tastemill.sources.scratch import stage

# Fields extracted from each hit, in addition to objectID.
HIT_FIELD_TYPES = {
    "title": "string",
    "url": "string",
    "points": "bigint",
    "num_comments": "bigint",
    "author": "string",
    "created_at_i": "bigint",
}

# Characters stripped from exported titles: commas and the typographic hyphen, dashes, quotes, ellipsis and prime.
TITLE_CHARS_TO_REMOVE = ",‑–—‘’“”…′"
REPORTING_ZONE = "America/New_York"
DEFAULT_HITS_PER_PAGE = 1000

_HIT_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in HIT_FIELD_TYPES.items()
)
_RESPONSE_SCHEMA = f"struct<hits array<struct<{_HIT_FIELDS_DDL}, objectID string>>, nbHits string, hitsPerPage string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"end_{uuid4().hex}"
_RECENCY_COLUMNS = ("fetched_at", "page_id", "position")

STORY_SCHEMA = f"object_id string, fetched_at timestamp_ntz, page_id bigint, position int, {_HIT_FIELDS_DDL}, n_hits bigint"


def validate_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``body`` into ``hits`` and ``is_last``, and add a validation ``status``.

    A page is ``ok`` if its body is a single complete JSON object with a ``hits`` array. Both parsed
    columns are null for all other pages and for records without a ``page_id``.
    """
    # Spark's parser ignores anything after the first value and returns partial results for truncated JSON.
    # Append an unguessable sentinel, which is the second element only if the body is one complete value.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"nbHits":"{_SENTINEL}"}}]}}')
    )
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{_RESPONSE_SCHEMA}>", _STRICT_JSON_OPTIONS
    )[_SENTINEL]
    response = get("parsed", 0)
    is_complete = (size("parsed") == 2) & (get("parsed", 1)["nbHits"] == _SENTINEL)
    status = (
        when(col("page_id").isNull(), "not_a_page")
        .when(is_complete & response["hits"].isNotNull(), OK)
        .when(is_complete, "no_hits")
        .when(col("body").isNull() | (trim("body") == ""), "blank")
        .otherwise("bad_json")
    )
    page_size = coalesce(
        response["hitsPerPage"].try_cast("decimal(38, 9)"), lit(DEFAULT_HITS_PER_PAGE)
    )
    is_last = coalesce(
        response["nbHits"].try_cast("decimal(38, 9)") < page_size, lit(False)
    )
    is_valid = col("status") == OK
    return (
        pages.withColumn("parsed", once(parsed))
        .withColumn("status", status)
        .withColumns(
            {
                "hits": when(is_valid, response["hits"]),
                "is_last": when(is_valid, is_last),
            }
        )
        .drop("parsed")
    )


def get_rejected_pages(validated_pages: DataFrame) -> DataFrame:
    """Return the raw pages that failed validation, with the rejection reason."""
    return get_rejected_rows(validated_pages).drop("hits", "is_last")


def explode_page_hits(validated_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per hit, with page metadata, ``position``, hit fields and ``object_id``."""
    page_columns = ("page_id", "feed_id", "crawl_id", "fetched_at")
    hits = accepted(validated_pages).select(
        *page_columns, posexplode("hits").alias("position", "hit")
    )
    return hits.select(*page_columns, "position", "hit.*").withColumnRenamed(
        "objectID", "object_id"
    )


def is_valid_story_id(object_id: Column) -> Column:
    """Return whether a hit's ID is neither null nor empty."""
    return object_id.isNotNull() & (object_id != "")


def get_story_versions(hits: DataFrame) -> DataFrame:
    """Return the hits that have a valid story ID, projected to ``STORY_SCHEMA``."""
    valid_hits = hits.filter(is_valid_story_id(col("object_id")))
    return valid_hits.select(
        "object_id",
        *_RECENCY_COLUMNS,
        *HIT_FIELD_TYPES,
        lit(1).cast("bigint").alias("n_hits"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate stories, keeping the most recently fetched record and summing ``n_hits`` over all versions."""
    latest = F.max(struct(*_RECENCY_COLUMNS, *HIT_FIELD_TYPES))
    stories = versions.groupBy("object_id").agg(
        latest.alias("latest"), F.sum("n_hits").alias("n_hits")
    )
    return stories.select("object_id", "latest.*", "n_hits")


def get_latest_stories(pages: DataFrame) -> DataFrame:
    """Return the latest version of each story in the raw ``pages``."""
    return latest_versions(get_story_versions(explode_page_hits(validate_pages(pages))))


def created_at(time_zone: str = REPORTING_ZONE) -> Column:
    """Return a story's creation time as a local timestamp in ``time_zone``."""
    return to_local_timestamp(col("created_at_i"), time_zone)


def clean_stories(stories: DataFrame, time_zone: str = REPORTING_ZONE) -> DataFrame:
    """Prepare stories for export: strip commas and typographic punctuation from titles, and format timestamps."""
    return stories.select(
        "object_id",
        regexp_replace("title", f"[{TITLE_CHARS_TO_REMOVE}]", "").alias("title"),
        "url",
        "points",
        "num_comments",
        "author",
        created_at(time_zone).cast("string").alias("created_at"),
    )


def compute_repost_similarities(stories: DataFrame) -> DataFrame:
    """Compute each repost's title similarity to the earliest story with the same URL, not to other reposts."""
    stories_with_url = stories.filter(
        (col("url") != "") & col("created_at_i").isNotNull()
    )
    stories_with_url = stage(
        stories_with_url.select("object_id", "url", "created_at_i", "title")
    )
    originals = (
        stories_with_url.groupBy("url")
        .agg(
            F.min(struct("created_at_i", "object_id", "title")).alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    reposts = lookup(stories_with_url, url=originals).filter(
        col("object_id") != col("original.object_id")
    )
    similarity = pairwise_tfidf_cosine(col("title"), col("original.title"))
    return reposts.select(
        "object_id",
        col("original.object_id").alias("original_id"),
        "url",
        similarity.alias("similarity"),
    )
