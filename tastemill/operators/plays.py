"""Validation, aggregation and implicit preferences for play counts keyed by user and song id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from tastemill.errors import EmptyInputError
from tastemill.operators.ordering import top_ranked
from tastemill.sources.records import OK, accepted
from tastemill.sources.scratch import checkpoint_with_metrics

# A song counts as liked at 3 or more plays; reports use 5 and 10 as thresholds for high play counts.
MIN_PLAYS_FOR_LIKE = 3
REPORTED_THRESHOLDS = (5, 10)

PAIR_KEY = ("user_id", "song_id")
TOTALS_SCHEMA = "user_id string, song_id string, plays bigint, preference int, first_delivery int, last_delivery int"


def preference(plays: Column, min_plays: int = MIN_PLAYS_FOR_LIKE) -> Column:
    """Return 1 if ``plays`` is at least ``min_plays``, otherwise 0."""
    return (plays >= min_plays).cast("int")


def validate_triplets(triplets: DataFrame) -> DataFrame:
    """Add a ``status`` column identifying each row's first missing field, or ``ok`` if none is missing."""
    status = (
        when(col("user_id").isNull(), "no_user")
        .when(col("song_id").isNull(), "no_song")
        .when(col("plays").isNull(), "no_count")
        .otherwise(OK)
    )
    return triplets.withColumn("status", status)


def filter_complete_triplets(triplets: DataFrame) -> DataFrame:
    """Return the rows with a non-null user, song and play count."""
    return accepted(validate_triplets(triplets))


def sum_plays_by_pair(triplets: DataFrame) -> DataFrame:
    """Return total ``plays`` and the source row count ``n_rows`` for each user-song pair."""
    return (
        filter_complete_triplets(triplets)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("plays").alias("plays"), count("*").alias("n_rows"))
    )


def get_liked_pairs(
    triplets: DataFrame, min_plays: int = MIN_PLAYS_FOR_LIKE
) -> DataFrame:
    """Return the pairs with at least ``min_plays`` total plays, raising ``EmptyInputError`` if there are none."""
    liked_pairs, metrics = checkpoint_with_metrics(
        sum_plays_by_pair(triplets).filter(col("plays") >= min_plays), n=count("*")
    )
    if not metrics["n"]:
        raise EmptyInputError(f"no user has played a song {min_plays} times or more")
    return liked_pairs


def to_totals_schema(triplets: DataFrame) -> DataFrame:
    """Convert complete triplets to ``TOTALS_SCHEMA``, keeping the ``delivery`` column."""
    return triplets.withColumns(
        {
            "plays": col("plays").cast("bigint"),
            "preference": preference(col("plays")),
            "first_delivery": col("delivery"),
            "last_delivery": col("delivery"),
        }
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Aggregate ``TOTALS_SCHEMA`` rows by user and song."""
    return totals.groupBy(*PAIR_KEY).agg(
        F.sum("plays").alias("plays"),
        preference(F.sum("plays")).alias("preference"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


def count_lines_by_threshold(
    validated_lines: DataFrame,
    *group_cols: str,
    thresholds: Sequence[int] = REPORTED_THRESHOLDS,
) -> DataFrame:
    """Count valid lines, lines meeting each play-count threshold and rejected lines in a single pass."""
    return validated_lines.groupBy(*group_cols).agg(
        count_if(col("status") == OK).alias("n_valid"),
        *(
            count_if(col("plays") >= threshold).alias(f"n_ge_{threshold}")
            for threshold in thresholds
        ),
        count_if(col("status") != OK).alias("n_rejected"),
    )


def get_most_liked_songs(triplets: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` songs ranked by number of fans, with their listener and play counts."""
    song_stats = (
        sum_plays_by_pair(triplets)
        .groupBy("song_id")
        .agg(
            F.sum(preference(col("plays"))).alias("n_fans"),
            count("*").alias("n_listeners"),
            F.sum("plays").alias("plays"),
        )
    )
    return top_ranked(song_stats, [desc("n_fans"), "song_id"], n)
