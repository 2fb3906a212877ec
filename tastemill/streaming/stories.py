"""Streaming jobs on search pages.

Crawls run in reverse chronological order and pages can arrive months late, so any watermark
would drop data. State is stored in upsert tables instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tastemill.operators.crawls import (
    PROGRESS_SCHEMA,
    combine_progress,
    feed_progress,
    progress_entries,
)
from tastemill.operators.stories import (
    validate_pages,
    clean_stories,
    created_at,
    explode_page_hits,
    get_story_versions,
    get_rejected_pages,
)
from tastemill.plans.stories import (
    merge_page_batch,
    materialize_parsed_pages,
    open_story_table,
)
from tastemill.sources.merged_table import UpsertTable, make_sum_combiner
from tastemill.streaming.feeds import Feed


def collect_stories(feed: Feed, output_path: str) -> DataFrame:
    """Upsert the latest version of each story and return the cleaned stories."""
    stories_table = open_story_table(feed.spark, output_path)
    feed.commit_batches(
        feed.read("story_pages"),
        stories_table.store,
        partial(merge_page_batch, stories_table),
    )
    return clean_stories(stories_table.read())


def follow_pages(feed: Feed, output_path: str) -> DataFrame:
    """Append all hits to the ``hits`` table, track each feed's crawls and stories, and return per-feed progress."""
    progress_table = UpsertTable(
        feed.spark, output_path, PROGRESS_SCHEMA, combine_progress
    )

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        with materialize_parsed_pages(batch_df) as validated_df:
            side_tables = {
                "hits": explode_page_hits(validated_df),
                "quarantine": get_rejected_pages(validated_df),
            }
            progress_table.merge(
                batch_label, progress_entries(validated_df), **side_tables
            )

    feed.commit_batches(feed.read("story_pages"), progress_table.store, commit_batch)
    return feed_progress(progress_table.read())


def count_stories_per_day(feed: Feed, output_path: str) -> DataFrame:
    """Maintain hit counts by story and creation date, and return daily counts of distinct stories and total hits."""
    schema = "day date, object_id string, n_hits bigint"
    hit_counts_table = UpsertTable(
        feed.spark, output_path, schema, make_sum_combiner("day", "object_id")
    )

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        versions_df = get_story_versions(
            explode_page_hits(validate_pages(batch_df))
        ).filter(col("created_at_i").isNotNull())
        hit_counts_table.merge(
            batch_label,
            versions_df.select(
                created_at().cast("date").alias("day"), "object_id", "n_hits"
            ),
        )

    feed.commit_batches(feed.read("story_pages"), hit_counts_table.store, commit_batch)
    return (
        hit_counts_table.read()
        .groupBy("day")
        .agg(count("*").alias("n_stories"), F.sum("n_hits").alias("n_hits"))
    )
