"""Input loaders shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.factors import FactorModel
from tastemill.operators.features import Corpus, collect_stop_words
from tastemill.operators.partitioning import stage_if_large, repartition_small_input
from tastemill.operators.post_space import PostSpace, build_post_corpus
from tastemill.operators.ratings import ratings_from_lines
from tastemill.operators.titles import get_titles_by_index
from tastemill.sources.records import (
    accepted,
    validate_encoded_lines,
    validate_mapping_lines,
    validate_track_lines,
)
from tastemill.sources.tables import FACTOR_RANK, load

# Categories used by the default clustering job.
DEFAULT_CATEGORIES = ("lore.tides", "lore.omens", "craft.lenses", "field.comets")


def rating_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and validate the lines of the tuple-text export."""
    return validate_encoded_lines(
        repartition_small_input(load(spark, sf_dir, "encoded_lines"))
    )


def ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ratings from the tuple-text export."""
    return ratings_from_lines(rating_lines(spark, sf_dir))


def reusable_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ratings and stage them if large, for queries that scan them more than once."""
    return stage_if_large(ratings(spark, sf_dir))


def tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid rows of the track catalogue."""
    return accepted(validate_track_lines(load(spark, sf_dir, "track_lines"))).drop(
        "line_id", "line"
    )


def mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid rows of the song dictionary."""
    return accepted(validate_mapping_lines(load(spark, sf_dir, "mapping_lines"))).drop(
        "line_id", "line"
    )


def titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one title per song index."""
    return get_titles_by_index(mapping(spark, sf_dir), tracks(spark, sf_dir))


def saved_model(spark: SparkSession, sf_dir: str) -> FactorModel:
    """Load the saved model from the user and song factor tables."""
    return FactorModel(
        load(spark, sf_dir, "user_factors"),
        load(spark, sf_dir, "song_factors"),
        FACTOR_RANK,
    )


def pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw search pages, repartitioning small inputs to parallelise parsing."""
    return repartition_small_input(load(spark, sf_dir, "story_pages"))


def posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the posts, repartitioning small inputs to parallelise tokenisation."""
    return repartition_small_input(load(spark, sf_dir, "posts"))


def stop_words(spark: SparkSession, sf_dir: str) -> list[str]:
    """Collect the stop words to the driver."""
    return collect_stop_words(load(spark, sf_dir, "stop_words"))


def load_corpus(spark: SparkSession, sf_dir: str) -> Corpus:
    """Load and tokenise all posts."""
    return build_post_corpus(posts(spark, sf_dir), stop_words(spark, sf_dir))


def build_tfidf_space(spark: SparkSession, sf_dir: str) -> PostSpace:
    """Build TF-IDF vectors for all posts."""
    return PostSpace.tfidf(load_corpus(spark, sf_dir))
