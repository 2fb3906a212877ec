"""Row indexes, running totals and ranks without an unpartitioned window over the whole table.

Rows are sorted into range partitions and checkpointed, which pins the sampled range bounds.
Each partition then computes its values locally and adds an offset for the preceding partitions;
only the per-partition totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tastemill.functions.evaluation import array_literal
from tastemill.operators.joins import lookup
from tastemill.sources.scratch import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def with_position(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``."""
    sorted_df = _sort_and_checkpoint(df, order_by)
    offsets, _ = _compute_partition_offsets(sorted_df, {output_col: lit(1)})
    return sorted_df.withColumn(output_col, offsets[output_col] + col("_row")).drop(
        "_part", "_row"
    )


def with_position_within(
    df: DataFrame, group_col: str, order_by: Order, output_col: str
) -> DataFrame:
    """Like :func:`with_position`, but restart at 0 for each non-null ``group_col`` value. Groups may span partitions."""
    indexed_df = with_position(df, [group_col, *order_by], output_col)
    group_offsets = indexed_df.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    return (
        lookup(indexed_df, **{group_col: group_offsets})
        .withColumn(output_col, col(output_col) - col("_start"))
        .drop("_start")
    )


def with_running_totals(
    df: DataFrame, order_by: Order, **count_exprs: Column
) -> DataFrame:
    """Add one column per keyword with the cumulative sum of its integer expression, including the current row."""
    sorted_df = _sort_and_checkpoint(df, order_by)
    offsets, n_partitions = _compute_partition_offsets(sorted_df, count_exprs)
    cumulative_window = (
        Window.partitionBy("_part")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: offsets[name] + F.sum(expr).over(cumulative_window)
        for name, expr in count_exprs.items()
    }
    return (
        sorted_df.repartitionById(n_partitions, "_part")
        .withColumns(totals)
        .drop("_part", "_row")
    )


def top_ranked(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with a one-based ``rank``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def sample_rows(
    df: DataFrame,
    row_count: int,
    sample_size: int,
    random_value: Column,
    *tie_breakers: Column | str,
) -> DataFrame:
    """Sample the ``sample_size`` of ``row_count`` rows with the lowest ``random_value``, a pseudo-random number between 0 and 1.

    A plain limit would collect ``sample_size`` rows from every task. The pre-filter keeps only about twice
    ``sample_size`` rows in total, and the probability that it keeps too few is below 1e-40.
    """
    return (
        df.filter(random_value * row_count < 2 * sample_size + 200)
        .orderBy(random_value, *tie_breakers)
        .limit(sample_size)
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Order, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows by ``order_by`` with a one-based ``rank``.

    Spark limits every group to ``n`` rows per task before the shuffle, so skewed groups stay small.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _sort_and_checkpoint(df: DataFrame, order_by: Order) -> DataFrame:
    position_cols = {
        "_part": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def _compute_partition_offsets(
    sorted_df: DataFrame, count_exprs: dict[str, Column]
) -> tuple[dict[str, Column], int]:
    """Return each expression's sum over all partitions preceding the row's own, and the number of partitions."""
    partition_totals = sorted_df.groupBy("_part").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    totals_by_id = {row["_part"]: row for row in partition_totals.collect()}
    n_partitions = max(totals_by_id, default=0) + 1

    def build_offset_array(name: str) -> Column:
        totals = (
            totals_by_id[partition_id][name] or 0 if partition_id in totals_by_id else 0
            for partition_id in range(n_partitions)
        )
        return array_literal(list(accumulate(totals, initial=0)), "array<bigint>")

    return {
        name: build_offset_array(name)[col("_part")] for name in count_exprs
    }, n_partitions
