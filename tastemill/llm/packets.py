"""Utilities for shuffling many small integers as compressed packets.

A shuffled row costs about 20 bytes even for a 3-byte payload. Instead of shuffling one row per word in
the corpus, each task sends one columnar packet to each reducer. A ``SCHEMA`` row records the packet's
``kind``, destination ``address`` and ``origin``; ``sums`` holds a few aggregates that Spark can read
without decoding the packet.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.llm.batches import HASH_MULTIPLIER, run_starts

Packet = list[bytes]
Columns = Sequence[np.ndarray]

SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "address": pa.int32(),
        "origin": pa.int32(),
        "packet": pa.list_(pa.binary()),
        "sums": pa.list_(pa.int64()),
    }
)

_HEADER_FORMAT = "<QB"
_ROWS_PER_CHUNK = 1 << 19


def pack(*columns: np.ndarray) -> Packet:
    """Encode integer arrays by dropping unused high bytes, splitting them into byte planes and compressing."""
    packet = []
    for column in columns:
        values = column.astype("<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.copy()
        packet.append(
            struct.pack(_HEADER_FORMAT, len(values), byte_width)
            + pa.compress(planes.tobytes(), "zstd", asbytes=True)
        )
    return packet


def unpack(packet: Packet) -> list[np.ndarray]:
    """Decode a packet produced by :func:`pack` into signed 64-bit integer arrays."""
    columns = []
    for encoded in packet:
        length, byte_width = struct.unpack_from(_HEADER_FORMAT, encoded)
        planes = pa.decompress(
            encoded[struct.calcsize(_HEADER_FORMAT) :], length * byte_width, "zstd"
        )
        column = np.zeros(length, np.int64)
        for plane in np.frombuffer(planes, np.uint8).reshape(byte_width, length)[::-1]:
            column <<= 8
            column |= plane
        columns.append(column)
    return columns


def group_indices_by_address(addresses: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct address to its indices, in ascending order."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    bounds = pairwise([*run_starts(addresses[order]), len(order)])
    return {int(addresses[order[start]]): order[start:end] for start, end in bounds}


def map_packet_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable[dict]]]
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield ``SCHEMA`` rows in groups of bounded size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(group), SCHEMA) for group in func(batches)
        )

    return df.mapInArrow(map_partition, from_arrow_schema(SCHEMA))


def map_packet_groups(
    partitioned: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
) -> DataFrame:
    """Group rows by ``keys`` within each partition and apply ``func`` to each group."""

    def map_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable[dict]]:
        return (
            func(rows)
            for _, rows in groupby(iter_packet_rows(batches), itemgetter(*keys))
        )

    return map_packet_partitions(partitioned.sortWithinPartitions(*keys), map_groups)


def iter_packet_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over packet rows, copying them out of their batches one at a time."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def sum_by_key(
    df: DataFrame,
    extract_columns: Callable[[Iterator[dict]], Iterable[Columns]],
    column_names: Sequence[str],
    n_reducers: int,
) -> DataFrame:
    """Sum the integer columns that ``extract_columns`` yields per partition, grouped by the first of ``column_names``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for table in _sum_in_chunks(extract_columns(iter_packet_rows(batches))):
            indices_by_address = group_indices_by_address(
                (table[0].view(np.uint64) * HASH_MULTIPLIER >> np.uint64(32))
                % n_reducers
            )
            yield [
                {"address": address, "packet": pack(*table[:, indices])}
                for address, indices in indices_by_address.items()
            ]

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(column_names), 0), np.int64)
        for table in _sum_in_chunks(
            unpack(row["packet"]) for row in iter_packet_rows(batches)
        ):
            totals = _merge_sums_by_key([totals, table])
        yield pa.record_batch(dict(zip(column_names, totals)))

    shuffled = map_packet_partitions(df, map_partition).repartitionById(
        n_reducers, "address"
    )
    return shuffled.mapInArrow(
        reduce_partition, ", ".join(f"{name} bigint" for name in column_names)
    )


def _sum_in_chunks(batches: Iterable[Columns]) -> Iterator[np.ndarray]:
    """Buffer consecutive batches into chunks of bounded size and yield each chunk's sums by key."""
    buffer, n_rows = [], 0
    for columns in batches:
        buffer.append(np.array(columns, np.int64))
        n_rows += len(columns[0])
        if n_rows >= _ROWS_PER_CHUNK:
            yield _merge_sums_by_key(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _merge_sums_by_key(buffer)


def _merge_sums_by_key(tables: list[np.ndarray]) -> np.ndarray:
    table = np.hstack(tables)
    table = table[:, np.argsort(table[0], kind="stable")]
    starts = run_starts(table[0])
    return np.vstack([table[0, starts], np.add.reduceat(table[1:], starts, axis=1)])
