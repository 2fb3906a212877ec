"""Distributed sums of model-sized arrays: the reduction behind every pass of k-means, LSA and least squares."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.errors import ModelTooLargeError

MODEL_BYTES = 512 << 20
DIRECT_BYTES = 1 << 20
_SLICE_NUMBERS = 4096
_SLICE_SCHEMA = "start bigint, numbers binary"


def validate_model_size(shape: tuple[int, ...]) -> int:
    """Return the size in bytes of an array held by every task and the driver, raising if it exceeds ``MODEL_BYTES``."""
    size_bytes = 8 * math.prod(shape)
    if size_bytes > MODEL_BYTES:
        raise ModelTooLargeError(
            f"a model of shape {shape} needs more than {MODEL_BYTES >> 20} MB in every task"
        )
    return size_bytes


def sum_over_tasks(
    rows: DataFrame,
    compute_partial_sums: Callable[
        [Iterator[pa.RecordBatch], Any], Iterable[np.ndarray]
    ],
    shape: tuple[int, ...],
    model: Any = None,
    tasks: int | None = None,
) -> np.ndarray:
    """Sum the arrays of ``shape`` that ``compute_partial_sums(batches, model)`` yields for each partition of ``rows``.

    ``model``, which holds arrays of similar size, is broadcast. Per-task sums are split into slices and
    reduced in a shuffle, so the driver receives a single array regardless of the task count. The shuffle
    is skipped if the number of ``tasks`` is known and it would save no more than ``DIRECT_BYTES``.
    """
    size_bytes = validate_model_size(shape)
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            compute_partial_sums(batches, broadcast_model.value), np.zeros(shape)
        ).ravel()
        offsets = range(0, total.size, _SLICE_NUMBERS)
        yield _to_record_batch(
            {offset: total[offset : offset + _SLICE_NUMBERS] for offset in offsets}
        )

    slices = rows.mapInArrow(sum_partition, _SLICE_SCHEMA)
    if tasks is None or (tasks - 1) * size_bytes > DIRECT_BYTES:
        n_reducers = min(
            math.ceil(math.prod(shape) / _SLICE_NUMBERS),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        slices = slices.repartition(n_reducers, "start").mapInArrow(
            _sum_slices, _SLICE_SCHEMA
        )

    total = np.zeros(math.prod(shape))
    try:
        for offset, slice_bytes in slices.collect():
            total[offset : offset + _SLICE_NUMBERS] += np.frombuffer(slice_bytes)
    finally:
        broadcast_model.destroy()
    return total.reshape(shape)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, slice_bytes in zip(batch["start"].to_pylist(), batch["numbers"]):
            totals[offset] = totals.get(offset, 0) + np.frombuffer(
                slice_bytes.as_buffer()
            )
    yield _to_record_batch(totals)


def _to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialised_slices = pa.array(
        [values.tobytes() for values in slices.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(slices), pa.int64()), "numbers": serialised_slices}
    )
