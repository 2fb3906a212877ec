"""Shuffle-free cross join of two tables of blocks.

Each pair of partitions is processed by its own task, which reads both directly from storage.
The task buffers one partition in memory and streams the other.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tastemill.errors import JobError

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 2**33

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 << 20
_batch_conf_lock = threading.Lock()
_saved_batch_confs: dict[SparkSession, list[str]] = {}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes for wide rows. Safe to use from concurrent threads."""
    with _batch_conf_lock:
        _saved_batch_confs.setdefault(spark, []).append(
            spark.conf.get(_BATCH_BYTES_CONF)
        )
        spark.conf.set(_BATCH_BYTES_CONF, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        with _batch_conf_lock:
            spark.conf.set(_BATCH_BYTES_CONF, _saved_batch_confs[spark].pop())
            if not _saved_batch_confs[spark]:
                del _saved_batch_confs[spark]


def map_partition_pairs(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    func: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to every pair of non-empty partitions from ``buffered_df`` and the materialised ``streamed_df``.

    Each partition of ``buffered_df`` must fit in memory and should consist of a few large rows.
    """

    def process_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            n_buffered = batch["passing"].null_count
            buffered_batches.append(_extract_side(batch.slice(0, n_buffered), "held"))
            if n_buffered < len(batch):
                streamed_batches = (
                    _extract_side(b, "passing")
                    for b in chain([batch.slice(n_buffered)], batches)
                )
                yield from func(
                    pa.Table.from_batches(buffered_batches), streamed_batches
                )

    # Each row matches only the other side's null sentinel row, so it reaches each task once.
    inner = _with_leading_null_row(buffered_df, "held").hint("shuffle_replicate_nl")
    pairs = _with_leading_null_row(streamed_df, "passing").join(
        inner, isnull("passing") != isnull("held")
    )
    # Arrow conversion takes quadratic time on consecutive null arrays, so substitute empty arrays.
    return pairs.withColumn(
        "held", coalesce("held", _placeholder_row(buffered_df.schema))
    ).mapInArrow(process_pair, schema)


def _placeholder_row(schema: StructType) -> Column:
    """Build a struct matching ``schema`` with empty arrays for array fields and nulls for all others."""
    defaults = (
        array() if isinstance(field.dataType, ArrayType) else lit(None)
        for field in schema
    )
    return struct(
        *(
            default.cast(field.dataType).alias(field.name)
            for default, field in zip(defaults, schema)
        )
    )


def _with_leading_null_row(df: DataFrame, col_name: str) -> DataFrame:
    """Pack rows into one struct column and prepend a null sentinel row to each non-empty partition."""
    is_first = monotonically_increasing_id() % _PARTITION_ID_STRIDE == 0
    flagged = df.select(
        struct("*").alias(col_name), is_first.cast("int").alias("blanks")
    )
    exploded = flagged.select(
        col_name, explode(sequence("blanks", lit(0))).alias("blank")
    )
    return exploded.select(when(col("blank") == 0, col(col_name)).alias(col_name))


def _extract_side(batch: pa.RecordBatch, col_name: str) -> pa.RecordBatch:
    if batch[col_name].null_count:
        raise JobError(
            "the cross join did not hand over the held rows before the passing ones"
        )
    return pa.RecordBatch.from_struct_array(batch[col_name])
