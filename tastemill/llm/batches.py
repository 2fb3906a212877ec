"""Helpers for tasks that process text as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier that mixes the low bits of a 64-bit value into its high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` holds about ``target_size`` bytes or elements in each."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*run_starts(cumulative_sizes // target_size), len(batch)]
        ):
            yield batch.slice(start, end - start)


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on whitespace and dictionary-encode the words.

    Returns the 64-bit hashes of the distinct words, every word's index into them, and each text's word count.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return (
        hashes,
        encoded.indices.to_numpy(),
        pc.list_value_length(words).fill_null(0).to_numpy(),
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def arrays_to_list_column(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more numeric arrays to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )
