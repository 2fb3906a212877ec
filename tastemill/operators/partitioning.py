"""Choices that depend on how large a DataFrame is. They go by the planner's estimate and run no job for it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.sources.scratch import stage

_MIN_BYTES_PER_TASK = 256 << 10
_READER_SPLIT_THRESHOLD_BYTES = 256 << 20


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the session would broadcast ``rows`` as a side of a join."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Costly ``rows`` that will be read more than once: staged, unless they are small enough to compute again."""
    return rows if is_broadcastable(rows) else stage(rows)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Deal a modest input out to the cores before costly work on each row.

    Such an input is often one Parquet row group, which a single task would have to parse alone.
    Large inputs come in many splits and are returned as they are.
    """
    size = _estimate_size_bytes(rows)
    tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    if size >= _READER_SPLIT_THRESHOLD_BYTES or tasks <= max(len(rows.inputFiles()), 1):
        return rows
    return rows.repartition(tasks)


def compact_partitions(rows: DataFrame) -> DataFrame:
    """The few ``rows`` that a wide scan leaves, gathered by their size so that not every task stores a tiny file."""
    return rows.hint("rebalance")


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
