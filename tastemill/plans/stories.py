"""Batch jobs over raw search pages. Each job writes unparseable pages to a ``quarantine`` table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from tastemill.concurrency import run_concurrently
from tastemill.operators.joins import JoinSide
from tastemill.operators.stories import (
    STORY_SCHEMA,
    validate_pages,
    clean_stories,
    latest_versions,
    is_valid_story_id,
    explode_page_hits,
    get_story_versions,
    get_rejected_pages,
)
from tastemill.sources.merged_table import UpsertTable
from tastemill.sources.records import nullify_raw_if_valid
from tastemill.sources.scratch import release, staged
from tastemill.sources.store import Version, publish
from tastemill.sources.story_files import read_pages, write_stories_csv


def materialize_parsed_pages(pages: DataFrame) -> AbstractContextManager[DataFrame]:
    """Validate and stage pages for the duration of a ``with`` block. Only rejected pages keep their ``body``."""
    return staged(nullify_raw_if_valid(validate_pages(pages), "body"))


def unpack_pages(pages: DataFrame, output_path: str, mode: str = "error") -> Version:
    """Publish the ``hits`` table, with one typed row per hit in the valid pages."""
    with publish(
        pages.sparkSession, output_path, mode
    ) as output, materialize_parsed_pages(pages) as validated:
        output.write_all(
            hits=explode_page_hits(validated), quarantine=get_rejected_pages(validated)
        )
    return output


def export_stories(spark: SparkSession, input_path: str, output_path: str) -> Version:
    """Publish the cleaned latest version of each story to the ``stories`` CSV directory. Reruns overwrite it.

    Hits without a valid story ID are written to ``quarantined_hits``.
    """
    with publish(spark, output_path, "overwrite") as output, materialize_parsed_pages(
        read_pages(spark, input_path)
    ) as validated:
        hits = explode_page_hits(validated)
        run_concurrently(
            spark,
            lambda: write_stories_csv(
                clean_stories(latest_versions(get_story_versions(hits))),
                output.path("stories"),
            ),
            lambda: output.write("quarantine", get_rejected_pages(validated)),
            lambda: output.write(
                "quarantined_hits", hits.filter(~is_valid_story_id(col("object_id")))
            ),
        )
    return output


def open_story_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the upsert table that holds the latest version of each story."""
    return UpsertTable(spark, path, STORY_SCHEMA, latest_versions)


def merge_page_batch(
    table: UpsertTable, label: str, pages: DataFrame, **side_tables: DataFrame
) -> None:
    """Upsert the stories from a batch of pages, always keeping the most recently fetched version."""
    with materialize_parsed_pages(pages) as validated:
        table.merge(
            label,
            get_story_versions(explode_page_hits(validated)),
            quarantine=get_rejected_pages(validated),
            **side_tables,
        )


def merge_pages(pages: DataFrame, path: str, n_batches: int = 3) -> DataFrame:
    """Merge unprocessed pages into the story table, and return the table.

    Each commit stores a digest of every input record, so a page is processed exactly once even if it
    arrives late. New pages are merged in ``n_batches`` ascending ``page_id`` ranges, with one commit
    per range. Records without a ``page_id`` are quarantined in the first commit.
    """
    table = open_story_table(pages.sparkSession, path)
    digest = struct(
        "page_id",
        xxhash64("feed_id", "crawl_id", "fetched_at", "body").alias("content"),
    )
    processed_digests = table.store.union(
        "records", "digest struct<page_id bigint, content bigint>"
    )
    new_digests = JoinSide.of(
        pages.select(digest.alias("digest")).join(processed_digests, "digest", "anti")
    )
    new_pages = new_digests.onto(pages.withColumn("digest", digest), "digest", "semi")
    min_page_id, max_page_id = (
        bound or 0
        for bound in new_digests.rows.agg(
            F.min("digest.page_id"), F.max("digest.page_id")
        ).first()
    )
    for start, end in pairwise(
        _compute_range_boundaries(min_page_id, max_page_id, n_batches)
        if new_digests.count
        else ()
    ):
        in_batch = col("page_id").between(start, end - 1) | isnull("page_id") & lit(
            start == min_page_id
        )
        batch_digests = (
            new_digests.rows.select("digest", "digest.page_id")
            .filter(in_batch)
            .select("digest")
        )
        label = f"through-page-{end - 1}.{len(table.store.versions)}"
        merge_page_batch(
            table,
            label,
            new_pages.filter(in_batch).drop("digest"),
            records=batch_digests,
        )
    release(new_digests.rows)
    return table.read()


def _compute_range_boundaries(min_id: int, max_id: int, n_ranges: int) -> Sequence[int]:
    return sorted(
        {
            min_id + (max_id + 1 - min_id) * index // n_ranges
            for index in range(n_ranges + 1)
        }
    )
