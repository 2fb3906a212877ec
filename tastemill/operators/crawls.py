"""Crawl progress, resume points and gap detection from validated search result pages.

A crawl paginates from newest to oldest. A page's boundary is its oldest timestamp, in seconds. Each request
asks for stories strictly older than the previous boundary, so it can skip stories that share that timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from tastemill.operators.joins import lookup
from tastemill.operators.stories import is_valid_story_id
from tastemill.sources.records import OK, accepted
from tastemill.sources.scratch import stage

PROGRESS_SCHEMA = (
    "feed_id bigint, crawl_id bigint, object_id string, n_pages bigint, n_failed bigint, n_hits bigint, "
    "oldest_second bigint, newest_second bigint, finished boolean"
)


def boundaries(validated_pages: DataFrame) -> DataFrame:
    """Return each page's hit count and boundary, and whether it is readable and the last of its crawl."""
    return validated_pages.select(
        "page_id",
        "crawl_id",
        (col("status") == OK).alias("readable"),
        array_size("hits").alias("n_hits"),
        _boundary().alias("next_boundary"),
        "is_last",
    )


def resume_points(validated_pages: DataFrame) -> DataFrame:
    """Return each crawl's page, failure and story counts and, if unfinished, the timestamp to resume from."""
    hits = validated_pages.withColumn("boundary", _boundary()).select(
        "crawl_id",
        "status",
        "is_last",
        "boundary",
        posexplode_outer("hits.objectID").alias("position", "object_id"),
    )
    is_first_in_page = coalesce("position", lit(0)) == 0
    is_finished = coalesce(bool_or("is_last"), lit(False))
    return hits.groupBy("crawl_id").agg(
        count_if(is_first_in_page).alias("n_pages"),
        count_if(is_first_in_page & (col("status") != OK)).alias("n_failed"),
        count_distinct(
            when(is_valid_story_id(col("object_id")), col("object_id"))
        ).alias("n_stories"),
        is_finished.alias("finished"),
        when(~is_finished, F.min("boundary")).alias("resume_second"),
    )


def progress_entries(validated_pages: DataFrame) -> DataFrame:
    """Build ``PROGRESS_SCHEMA`` rows: one per page, keyed by its crawl, and one per story occurrence."""
    pages = validated_pages.filter(col("page_id").isNotNull())
    page_entries = pages.select(
        "feed_id",
        "crawl_id",
        lit(1).alias("n_pages"),
        (col("status") != OK).cast("int").alias("n_failed"),
        coalesce(array_size("hits"), lit(0)).alias("n_hits"),
        col("is_last").alias("finished"),
        _boundary().alias("oldest_second"),
        array_max("hits.created_at_i").alias("newest_second"),
    )
    hits = pages.select("feed_id", explode("hits.objectID").alias("object_id"))
    return page_entries.unionByName(
        hits.filter(is_valid_story_id(col("object_id"))), allowMissingColumns=True
    )


def combine_progress(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one ``PROGRESS_SCHEMA`` row per (feed, crawl) and one per (feed, story)."""
    grouped = entries.groupBy("feed_id", "crawl_id", "object_id")
    return grouped.agg(*_progress_totals(), bool_or("finished").alias("finished"))


def feed_progress(progress: DataFrame) -> DataFrame:
    """Return each feed's counts of pages, failures, crawls, finished crawls, hits and stories, and its time range."""
    counts = {
        "n_crawls": F.count("crawl_id"),
        "n_finished": count_if("finished"),
        "n_stories": F.count("object_id"),
    }
    feeds = progress.groupBy("feed_id").agg(
        *_progress_totals(), *(count.alias(name) for name, count in counts.items())
    )
    return feeds.select(
        *("feed_id", "n_pages", "n_failed", "n_crawls", "n_finished"),
        *("n_hits", "n_stories", "oldest_second", "newest_second"),
    )


def find_missed_stories(validated_pages: DataFrame) -> DataFrame:
    """Find stories that a crawl never fetched but that exist in its feed at one of its boundary timestamps.

    Counts identify the boundaries where a crawl fetched fewer stories than the feed has for that timestamp. Only
    those boundaries are joined to the stories, so a hot timestamp is cheap unless many of its stories were missed.
    """
    pages = accepted(validated_pages).withColumn("boundary", _boundary())
    hits = stage(
        pages.select(
            "crawl_id", "feed_id", "boundary", explode("hits").alias("hit")
        ).select(
            "crawl_id",
            "feed_id",
            "boundary",
            "hit.created_at_i",
            col("hit.objectID").alias("object_id"),
        )
    )

    def key_by_time(timestamp_col: str, *columns: str) -> DataFrame:
        join_key = struct("feed_id", col(timestamp_col).alias("second")).alias("moment")
        return (
            hits.select("feed_id", timestamp_col, *columns)
            .dropna()
            .distinct()
            .select(join_key, *columns)
        )

    is_story = is_valid_story_id(col("object_id"))
    stories = key_by_time("created_at_i", "object_id").filter(is_story)
    feed_counts = stories.groupBy("moment").agg(F.count("*").alias("n_stories"))
    crawl_counts = (
        key_by_time("created_at_i", "crawl_id", "object_id")
        .filter(is_story)
        .groupBy("moment", "crawl_id")
        .count()
    )
    coverage = lookup(key_by_time("boundary", "crawl_id"), moment=feed_counts).join(
        crawl_counts, ["moment", "crawl_id"], "left"
    )
    gaps = stage(
        coverage.filter(coalesce("count", lit(0)) < col("n_stories")).select(
            "moment", "crawl_id"
        )
    )
    gap_stories = lookup(stories, moment=gaps)
    candidates = gap_stories.groupBy("crawl_id", "object_id").agg(
        F.min("moment.second").alias("boundary_second")
    )
    return candidates.join(
        hits.select("crawl_id", "object_id").distinct(),
        ["crawl_id", "object_id"],
        "anti",
    )


def _progress_totals() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_pages", "n_failed", "n_hits")]
    return [
        *sums,
        F.min("oldest_second").alias("oldest_second"),
        F.max("newest_second").alias("newest_second"),
    ]


def _boundary() -> Column:
    return array_min("hits.created_at_i")
