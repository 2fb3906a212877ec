"""Ratings used as training input: one row per ``user_idx`` and ``song_idx``, with plays and preference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from tastemill.functions.hashing import digest_number
from tastemill.operators.joins import lookup
from tastemill.operators.plays import preference
from tastemill.sources.records import accepted

INDEX_PAIR_KEY = ("user_idx", "song_idx")

TRAINING, VALIDATION, TEST = SET_NAMES = ("training", "validation", "test")

# Training and validation split sizes, in tenths of the ratings; the test set gets the rest.
TRAINING_TENTHS = 6
VALIDATION_TENTHS = 2


def ratings_from_lines(validated_lines: DataFrame) -> DataFrame:
    """Aggregate the tuple-text lines that passed validation into one rating per user and song."""
    return ratings_from_plays(accepted(validated_lines))


def ratings_from_plays(records: DataFrame) -> DataFrame:
    """Aggregate play records into one rating per user and song."""
    totals = records.groupBy(*INDEX_PAIR_KEY).agg(F.sum("plays").alias("plays"))
    return totals.withColumn("preference", preference(col("plays")))


def assign_split(ratings: DataFrame) -> DataFrame:
    """Assign each rating to a split by hashing only its key, so assignments are stable across reruns and new data."""
    bucket = digest_number(concat_ws("|", *INDEX_PAIR_KEY)) % 10
    split_by_bucket = [TRAINING] * TRAINING_TENTHS + [VALIDATION] * VALIDATION_TENTHS
    return ratings.withColumn(
        "set_name", coalesce(get(lit(split_by_bucket), bucket.cast("int")), lit(TEST))
    )


def is_in_split(split_name: str) -> Column:
    """Return a predicate matching the ratings in the given split."""
    return col("set_name") == split_name


def split_size_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions ``n_training``, ``n_validation`` and ``n_test`` that count ratings per split."""
    return {
        f"n_{split_name}": count(when(is_in_split(split_name), 1))
        for split_name in SET_NAMES
    }


def explode_by_side(ratings: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each rating into a user row and a song row, with ``side``, ``idx`` and the columns in ``keep_cols``."""
    side_cols = [col("user_idx").alias("user"), col("song_idx").alias("song")]
    return ratings.unpivot(list(keep_cols), side_cols, "side", "idx")


def aggregate_lines(validated_lines: DataFrame) -> DataFrame:
    """Aggregate validated lines into ratings with a ``lines`` count. Rejected lines are grouped under null indexes."""
    totals = validated_lines.groupBy(*INDEX_PAIR_KEY).agg(
        count("*").alias("lines"), F.sum("plays").alias("plays")
    )
    return totals.withColumn("preference", preference(col("plays")))


def profile_lines(validated_lines: DataFrame) -> DataFrame:
    """Return one row of exact line, rating, user and song counts from a single scan of the validated lines."""
    return profile_aggregated_lines(aggregate_lines(validated_lines))


def profile_aggregated_lines(aggregated_lines: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`profile_lines` from the output of :func:`aggregate_lines`."""
    pairs = aggregated_lines.withColumnRenamed("preference", "liked")
    counts_by_id = (
        explode_by_side(pairs, "lines", "liked")
        .groupBy("side", "idx")
        .agg(
            F.sum("lines").alias("lines"),
            count("liked").alias("ratings"),
            F.sum("liked").alias("liked"),
        )
    )
    is_user = col("side") == "user"
    is_valid = col("idx").isNotNull()
    has_no_likes = col("liked") == 0

    def sum_if(column: str, condition: Column = is_user) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return counts_by_id.agg(
        sum_if("lines").alias("n_lines"),
        sum_if("lines", is_user & ~is_valid).alias("n_rejected"),
        sum_if("ratings").alias("n_ratings"),
        count_if(is_user & is_valid).alias("n_users"),
        count_if(~is_user & is_valid).alias("n_songs"),
        sum_if("liked").alias("n_positive"),
        count_if(is_user & has_no_likes).alias("n_users_without_positive"),
        count_if(~is_user & has_no_likes).alias("n_songs_without_positive"),
    )


def count_cold_start_ratings(split_ratings: DataFrame) -> DataFrame:
    """For each held-out split, count the ratings whose user or song is absent from the training set."""
    training_df = split_ratings.filter(is_in_split(TRAINING))
    training_ids = {
        key: training_df.select(key).distinct().withColumn(f"has_{key}", lit(True))
        for key in INDEX_PAIR_KEY
    }
    held_out_df = lookup(
        split_ratings.filter(~is_in_split(TRAINING)), "left", **training_ids
    )
    is_known_user, is_known_song = (
        col(f"has_{key}").isNotNull() for key in INDEX_PAIR_KEY
    )
    conditions = {
        "n_ratings": lit(True),
        "n_known": is_known_user & is_known_song,
        "n_new_user": ~is_known_user & is_known_song,
        "n_new_song": is_known_user & ~is_known_song,
        "n_new_both": ~is_known_user & ~is_known_song,
    }

    def build_split_counts(split_name: str) -> Column:
        count_exprs = (
            count_if(is_in_split(split_name) & condition).alias(column)
            for column, condition in conditions.items()
        )
        return struct(lit(split_name).alias("set_name"), *count_exprs)

    return held_out_df.agg(
        array(build_split_counts(VALIDATION), build_split_counts(TEST)).alias("sets")
    ).select(inline("sets"))
