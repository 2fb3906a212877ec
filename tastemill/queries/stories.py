"""Queries on raw story search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.crawls import boundaries, find_missed_stories, resume_points
from tastemill.operators.stories import (
    HIT_FIELD_TYPES,
    validate_pages,
    get_latest_stories,
    compute_repost_similarities,
)
from tastemill.plans.cluster import cluster_titles
from tastemill.plans.stories import export_stories, merge_pages, unpack_pages
from tastemill.queries import inputs
from tastemill.sources.landing import land_pages
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.story_files import read_stories_csv
from tastemill.sources.tables import load
from tastemill.streaming.feeds import replay
from tastemill.streaming.stories import (
    collect_stories,
    count_stories_per_day,
    follow_pages,
)

TITLE_TOPICS = 8


def story_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the parseable pages into one typed row per search hit."""
    output = unpack_pages(inputs.pages(spark, sf_dir), new_scratch_path(spark, "hits"))
    return output.read("hits").select(
        "page_id", "position", *HIT_FIELD_TYPES, "object_id"
    )


def export_stories_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export stories to CSV with cleaned titles and New York local timestamps, then read them back."""
    output = export_stories(
        spark,
        land_pages(load(spark, sf_dir, "story_pages")),
        new_scratch_path(spark, "stories"),
    )
    return read_stories_csv(spark, output.path("stories"))


def upsert_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stories from each batch of pages and return the latest version of each story."""
    stories = merge_pages(
        load(spark, sf_dir, "story_pages"), new_scratch_path(spark, "stories")
    )
    return stories.select("object_id", *HIT_FIELD_TYPES, "page_id", "n_hits")


def page_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's earliest timestamp (the next request's pagination cursor) and whether it is the last page."""
    return boundaries(validate_pages(inputs.pages(spark, sf_dir)))


def crawl_resume_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each crawl's completion status and, if unfinished, the timestamp to resume from."""
    return resume_points(validate_pages(inputs.pages(spark, sf_dir)))


def boundary_lost_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stories that a crawl missed at its page boundary timestamps."""
    return find_missed_stories(validate_pages(inputs.pages(spark, sf_dir)))


def repost_title_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cosine similarity between each repost's title and that of the earliest story with the same URL."""
    return compute_repost_similarities(get_latest_stories(inputs.pages(spark, sf_dir)))


def cluster_story_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each story to one of eight topics by clustering the titles."""
    stories = get_latest_stories(inputs.pages(spark, sf_dir))
    stop_words = inputs.stop_words(spark, sf_dir)
    return cluster_titles(
        stories, stop_words, TITLE_TOPICS, new_scratch_path(spark, "topics")
    ).read("clusters")


def stream_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the cleaned stories over a stream of pages."""
    return replay(load(spark, sf_dir, "story_pages"), collect_stories)


def stream_story_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily counts (New York time) of hits and distinct stories over a stream of pages."""
    return replay(load(spark, sf_dir, "story_pages"), count_stories_per_day)


def follow_page_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain per-feed page, failure, crawl and story counts over a stream of JSON page files."""
    return replay(load(spark, sf_dir, "story_pages"), follow_pages, "json")
