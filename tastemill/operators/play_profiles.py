"""Play-count distribution statistics used to choose a preference threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tastemill.operators.ordering import with_running_totals
from tastemill.operators.plays import filter_complete_triplets, sum_plays_by_pair
from tastemill.sources.scratch import checkpoint_with_metrics

PERCENTILES = (25, 50, 75, 90, 95, 99)
QUANTILE_ACCURACY = 5_000

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_SCHEMA = "delivery int, n_rows bigint, users binary, songs binary, pairs binary"
_SKETCH_MERGE_BUCKETS = 64
_SKETCHED_COLUMNS = {
    "users": ("user_id",),
    "songs": ("song_id",),
    "pairs": ("user_id", "song_id"),
}


def compute_threshold_coverage(triplets: DataFrame) -> DataFrame:
    """Count the pairs, users and songs retained when each distinct pair total is used as the threshold."""
    pair_totals = sum_plays_by_pair(triplets)
    # A user or song meets a threshold if and only if its largest pair total does.
    max_plays = _aggregate_per_user_and_song(pair_totals, F.max("plays"))
    plays_by_level = pair_totals.select(
        lit("pair").alias("level"), "plays"
    ).unionByName(max_plays)
    count_exprs = (
        count_if(col("level") == level).alias(f"n_{level}s")
        for level in ("pair", "user", "song")
    )
    histogram, metrics = checkpoint_with_metrics(
        plays_by_level.groupBy("plays").agg(*count_exprs), n_pairs=F.sum("n_pairs")
    )
    cumulative_counts = with_running_totals(
        histogram,
        [desc("plays")],
        n_pairs_at_least=col("n_pairs"),
        n_users_at_least=col("n_users"),
        n_songs_at_least=col("n_songs"),
    )
    pair_fraction = col("n_pairs_at_least") / lit(metrics["n_pairs"]).cast("double")
    return cumulative_counts.withColumn("share_at_least", pair_fraction).drop(
        "n_users", "n_songs"
    )


def compute_play_quantiles(
    triplets: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of the play totals per pair, user and song, with a rank error of ``1 / QUANTILE_ACCURACY``."""
    pair_totals = sum_plays_by_pair(triplets)
    user_and_song_totals = _aggregate_per_user_and_song(pair_totals, F.sum("plays"))
    plays_by_level = pair_totals.select(
        lit("pair").alias("level"), "plays"
    ).unionByName(user_and_song_totals)
    quantiles = percentile_approx(
        "plays", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        plays_by_level.groupBy("level")
        .agg(count("*").alias("n"), quantiles.alias("plays"))
        .select(
            "level",
            "n",
            inline(arrays_zip(lit(list(percentiles)).alias("percent"), "plays")),
        )
        .select("level", "percent", "n", "plays")
    )


def build_delivery_sketches(triplets: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and mergeable HyperLogLog sketches of users, songs and pairs for each delivery.

    Per-task sketches are merged in two stages so that no single task has to merge all of a delivery's sketches.
    """
    sketch_exprs = (
        hll_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in _SKETCHED_COLUMNS.items()
    )
    partial_sketches = (
        filter_complete_triplets(triplets)
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("delivery", "merger")
        .agg(count("*").alias("n_rows"), *sketch_exprs)
    )
    return _merge_sketches(partial_sketches, "delivery")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each delivery and across all deliveries (scope ``all``)."""
    per_delivery = sketches.withColumn("scope", col("delivery").cast("string")).drop(
        "delivery"
    )
    overall = _merge_sketches(sketches).withColumn("scope", lit("all"))

    def estimate_cardinality(sketch_col: str) -> Column:
        # The estimate of an unmerged sketch depends on update order. Unioning the sketch with itself
        # forces an estimate from the registers alone, which depend only on the set of values.
        return hll_sketch_estimate(
            hll_union(sketch_col, sketch_col, allowDifferentLgConfigK=True)
        )

    return per_delivery.unionByName(overall).select(
        "scope",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        *(
            estimate_cardinality(sketch_col).alias(f"n_{sketch_col}")
            for sketch_col in _SKETCHED_COLUMNS
        ),
    )


def _merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    union_exprs = (hll_union_agg(name).alias(name) for name in _SKETCHED_COLUMNS)
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), *union_exprs
    )


def _aggregate_per_user_and_song(pair_totals: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate per user and per song in a single shuffle, returning ``level`` and ``plays``."""
    unpivoted_df = pair_totals.unpivot(
        "plays",
        [col("user_id").alias("user"), col("song_id").alias("song")],
        "level",
        "id",
    )
    return unpivoted_df.groupBy("level", "id").agg(agg_expr.alias("plays")).drop("id")
