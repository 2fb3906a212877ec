"""Tests for work distribution: key skew, multi-partition row numbering, size limits and unnecessary shuffles."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tastemill.errors import ModelTooLargeError
from tastemill.functions.hashing import uniform_hash
from tastemill.operators import centres, features, reductions
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import (
    sample_rows,
    top_ranked,
    with_position,
    with_position_within,
    with_running_totals,
)
from tastemill.operators.vector_table import VectorTable
from tests.comparing import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_max_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(table, how):
    fact_df = table(zip([1] * 300 + [None] * 50 + list(range(400))), "key int")
    dimension_df = table(
        [(1, "a"), (1, "b"), (None, "c"), (2**40, "d"), (399, "e")],
        "key bigint, name string",
    )
    assert collect_sorted_tuples(
        lookup(fact_df, how, key=dimension_df)
    ) == collect_sorted_tuples(fact_df.join(dimension_df, "key", how))


def test_lookup_spreads_skewed_key_across_partitions(spark):
    fact_df = spark.range(0, 64_000, 1, 64).select(
        (col("id") * (col("id") % 2)).alias("key")
    )
    dimension_df = spark.range(64_000).toDF("key")
    assert get_max_partition_fraction(fact_df.join(dimension_df, "key")) > 0.5
    assert get_max_partition_fraction(lookup(fact_df, key=dimension_df)) < 0.2


def test_positions_follow_code_point_order_across_partitions(table):
    ids = sorted([f"id{i}" for i in range(500)] + ["", "Z", "￮", "\U0001f600"])
    numbered_df = with_position(
        table(zip(reversed(ids)), "id string"), ["id"], "position"
    )
    assert collect_sorted_tuples(numbered_df, "position", "id") == list(enumerate(ids))
    assert get_max_partition_fraction(numbered_df) < 0.2


def test_positions_within_group_spanning_multiple_partitions(table):
    rows = [
        (group, 7 * position)
        for group, size in ((1, 3), (2, 400), (3, 1))
        for position in range(size)
    ]
    numbered_df = with_position_within(
        table(rows, "owner int, value int"), "owner", ["value"], "position"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (group, value, value // 7) for group, value in rows
    ]


def test_indexes_and_salted_joins_are_stable_after_shuffle_output_loss(spark):
    fact_df = spark.range(0, 30_000, 1, 7).select(
        (col("id") * (col("id") % 2)).alias("key")
    )
    indexed_df = lookup(fact_df, key=with_position(fact_df.distinct(), ["key"], "idx"))
    original_rows = sorted(indexed_df.collect())
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(indexed_df.collect())
        == original_rows
        == [(0, 0)] * 15_000 + [(2 * idx - 1, idx) for idx in range(1, 15_001)]
    )


def test_running_totals_accumulate_across_partitions(spark):
    totals_df = with_running_totals(spark.range(100), [desc("id")], total=col("id"))
    assert collect_sorted_tuples(totals_df) == sorted(
        zip(range(99, -1, -1), accumulate(range(99, -1, -1)))
    )


@pytest.mark.parametrize("n", [3, 1000])
def test_top_ranked(spark, n):
    assert collect_sorted_tuples(
        top_ranked(spark.range(50), [desc("id")], n), "rank", "id"
    ) == [(rank, 50 - rank) for rank in range(1, min(n, 50) + 1)]


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (7, 10), (100_000, 1), (100_000, 500)]
)
def test_prefiltered_sample_matches_sort_and_limit(spark, count, size):
    df = spark.range(count)
    sample_key = uniform_hash("id", seed=3)
    assert (
        sample_rows(df, count, size, sample_key).collect()
        == df.orderBy(sample_key).limit(size).collect()
    )


@pytest.mark.parametrize("tasks", [None, 5])
def test_sum_over_tasks_with_and_without_shuffle(spark, tasks):
    model = np.arange(3.0 * 5000).reshape(3, 5000)

    def compute_partial_sums(batches, model):
        return (len(batch) * model for batch in batches)

    total = reductions.sum_over_tasks(
        spark.range(0, 3, 1, 5), compute_partial_sums, model.shape, model, tasks
    )
    assert np.array_equal(total, 3 * model)


def test_per_task_size_limits_are_enforced(spark, table, monkeypatch):
    monkeypatch.setattr(reductions, "MODEL_BYTES", 100)
    monkeypatch.setattr(centres, "MOST_GROUPS", 2)
    monkeypatch.setattr(features, "MOST_STOP_WORDS", 2)
    df = table([(key, [1.0]) for key in range(3)], "key int, vector array<double>")
    oversized_operations = (
        lambda: centres.with_nearest_centre(df, np.zeros((13, 1))),
        lambda: centres.group_by_label(VectorTable.of(df, "key", 1), "key"),
        lambda: features.collect_stop_words(table(zip("abc"), "word string")),
    )
    for operation in oversized_operations:
        with pytest.raises(ModelTooLargeError):
            operation()
