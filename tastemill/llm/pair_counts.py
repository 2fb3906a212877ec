"""Bigram counts in shards of bounded size. A bigram is a token and its context, the preceding token.

Tokens are whitespace-delimited, ASCII-lowercased words plus an end-of-text token, which also serves
as the context of a text's first token. Words are identified by 64-bit hashes, and contexts by the low
48 bits. Each word's bigrams are routed to its home shard. To limit skew, a hot word's bigrams are
split by context across consecutive shards, starting at its home shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    spark_partition_id,
)

from tastemill.functions.hashing import hash_bucket
from tastemill.llm.batches import (
    dictionary_encode_words,
    distinct,
    find_sorted_indices,
    split_batches,
    run_starts,
)
from tastemill.llm.packets import (
    Packet,
    group_indices_by_address,
    pack,
    map_packet_groups,
    map_packet_partitions,
    unpack,
)
from tastemill.operators.reductions import validate_model_size
from tastemill.sources.scratch import release, stage_with_metrics

TEXT_BYTES_PER_SHARD = 16 << 20
TASKS_PER_MERGE = 256
# Hot words are detected from a sample. Sampling affects only shard assignment; every bigram is still counted.
TEXTS_PER_SAMPLED_TEXT = 256

# Packet kinds: the merged counts of a shard, and the partial counts from a batch of texts.
SHARD, TOKENS = "shard", "tokens"

_LEAST_SHARDS = 8
_BYTES_PER_ROW = 64
_TEXT_BYTES_AT_ONCE = 6 << 20
_ENTRIES_PER_MERGE = 1 << 20
_END_OF_TEXT = 0


def to_context_hash(words: np.ndarray) -> np.ndarray:
    return words & (2**48 - 1)


def estimate_shard_count(texts: DataFrame) -> int:
    """Estimate the number of shards needed from the size of the ``text`` column."""
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    return max(math.ceil(total_bytes / TEXT_BYTES_PER_SHARD), _LEAST_SHARDS)


@dataclass(frozen=True)
class ShardLayout:
    """The shard count, the sorted ``hot_words`` and the number of ``parts`` each hot word is split into."""

    n_shards: int
    hot_words: np.ndarray
    parts: np.ndarray

    def home(self, words: np.ndarray) -> np.ndarray:
        """Return each word's home shard. A word hash and its context hash map to the same shard."""
        return to_context_hash(words) % self.n_shards

    def parts_of(self, words: np.ndarray) -> np.ndarray:
        return np.append(self.parts, 1)[find_sorted_indices(self.hot_words, words)]


class BigramCounts(NamedTuple):
    """Bigram ``counts`` for sorted ``keys``, each encoding an index into the sorted ``words`` and ``contexts``."""

    words: np.ndarray
    contexts: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def packed(self) -> Packet:
        return pack(
            *(np.diff(sorted_values, prepend=0) for sorted_values in self[:3]),
            self.counts,
        )

    @classmethod
    def unpacked(cls, packet: Packet) -> tuple[BigramCounts, list[np.ndarray]]:
        """Decode a packet into its leading bigram counts and any remaining arrays."""
        words, contexts, keys, counts, *rest = unpack(packet)
        return cls(np.cumsum(words), np.cumsum(contexts), np.cumsum(keys), counts), rest

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's indices into ``words`` and ``contexts``."""
        context_bits = len(self.contexts).bit_length()
        return self.keys >> context_bits, self.keys & ((1 << context_bits) - 1)

    def repeated(self) -> BigramCounts:
        """Return the counts of bigrams that occur more than once, preserving order."""
        is_repeated = self.counts > 1
        word_idx, context_idx = self._replace(keys=self.keys[is_repeated]).places()
        (words, word_idx), (contexts, context_idx) = _compact_dictionary(
            self.words, word_idx
        ), _compact_dictionary(self.contexts, context_idx)
        return BigramCounts(
            words,
            contexts,
            _encode_bigram_keys(word_idx, context_idx, contexts),
            self.counts[is_repeated],
        )

    def keys_among(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Re-encode the keys against ``words`` and ``contexts``, which are sorted supersets of this table's own."""
        word_idx, context_idx = self.places()
        return _encode_bigram_keys(
            words.searchsorted(self.words)[word_idx],
            contexts.searchsorted(self.contexts)[context_idx],
            contexts,
        )

    def finder(self) -> Callable[[BigramCounts], np.ndarray]:
        """Return a function that maps each bigram of another table to its index in this one, or -1 if absent."""
        word_indexer, context_indexer, key_indexer = (
            pd.Index(values).get_indexer for values in self[:3]
        )

        def find_indices(other: BigramCounts) -> np.ndarray:
            word_idx, context_idx = other.places()
            return key_indexer(
                _encode_bigram_keys(
                    word_indexer(other.words)[word_idx],
                    context_indexer(other.contexts)[context_idx],
                    self.contexts,
                )
            )

        return find_indices


def plan_shard_layout(texts: DataFrame) -> ShardLayout:
    """Plan a layout in which no word takes much more than half a shard, with at most ``2 * n_shards`` hot words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            words, codes, _ = _encode_tokens(batch["text"])
            yield pa.record_batch({"word": words, "n": np.bincount(codes)})

    n_shards = estimate_shard_count(texts)
    validate_model_size((2, 2 * n_shards))
    sample = texts.where(hash_bucket("text", TEXTS_PER_SAMPLED_TEXT) == 0).mapInArrow(
        count_words, "word bigint, n bigint"
    )
    counts, metrics = stage_with_metrics(
        sample.groupBy("word").agg(F.sum("n").alias("n")), tokens=F.sum("n")
    )
    n_splits = ceil(col("n") * (2 * n_shards / (metrics["tokens"] or 1))).alias("parts")
    hot_words = (
        counts.select("word", n_splits).where("parts > 1").toArrow().sort_by("word")
    )
    release(counts)
    return ShardLayout(
        n_shards,
        hot_words["word"].to_numpy(),
        np.minimum(hot_words["parts"].to_numpy(), n_shards),
    )


def route_tokens_to_shards(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Emit one packet of partial bigram counts per batch of texts and destination shard.

    If ``texts`` has a ``doc_id`` column, the counts are followed by the ids and each token's index into them, in bigram order.
    """

    def route_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        words, codes, lengths = _encode_tokens(batch["text"])
        contexts, word_to_context = np.unique(
            to_context_hash(words), return_inverse=True
        )
        context_codes = word_to_context.astype(np.int32).take(np.roll(codes, 1))
        row_idx = np.repeat(np.arange(len(batch), dtype=np.int32), lengths)
        n_splits = layout.parts_of(words)
        shards = layout.home(words).astype(np.int32).take(codes)
        hot_idx = np.flatnonzero((n_splits > 1).take(codes))
        shards[hot_idx] = (
            shards[hot_idx]
            + contexts[context_codes[hot_idx]] % n_splits[codes[hot_idx]]
        ) % layout.n_shards

        row_bits = len(batch).bit_length()
        for address, indices in group_indices_by_address(shards).items():
            (shard_words, word_idx), (shard_contexts, context_idx) = (
                _compact_dictionary(words, codes[indices]),
                _compact_dictionary(contexts, context_codes[indices]),
            )
            tokens = np.sort(
                _encode_bigram_keys(word_idx, context_idx, shard_contexts) << row_bits
                | row_idx[indices]
            )
            starts = run_starts(tokens >> row_bits)
            counts = BigramCounts(
                shard_words,
                shard_contexts,
                tokens[starts] >> row_bits,
                np.diff(starts, append=len(indices)),
            )
            packet = counts.packed()
            if "doc_id" in batch.schema.names:
                packet += pack(
                    *_compact_dictionary(
                        batch["doc_id"].to_numpy(), tokens & ((1 << row_bits) - 1)
                    )
                )
            yield {"kind": TOKENS, "address": address, "packet": packet}

    return map_packet_partitions(
        texts,
        lambda batches: map(
            route_batch, split_batches(batches, "text", _TEXT_BYTES_AT_ONCE)
        ),
    )


def count_bigrams_by_shard(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Compute and stage each shard's bigram counts, with its token count in ``sums``.

    Counts are merged by tree aggregation, which limits each task's fan-in to ``TASKS_PER_MERGE``.
    """

    def merge_group(rows: Iterator[dict]) -> Iterator[dict]:
        first_row = next(rows)
        merged = _merge_counts(
            BigramCounts.unpacked(row["packet"])[0] for row in chain([first_row], rows)
        )
        yield first_row | {
            "kind": SHARD,
            "packet": merged.packed(),
            "sums": [int(merged.counts.sum())],
        }

    counts = route_tokens_to_shards(texts, layout).withColumn(
        "origin", spark_partition_id()
    )
    while True:
        grouped = counts.withColumn(
            "origin", floor(col("origin") / TASKS_PER_MERGE).cast("int")
        )
        partitioned = grouped.repartitionById(
            layout.n_shards, (col("address") + col("origin")) % layout.n_shards
        )
        previous_counts = counts
        counts, metrics = stage_with_metrics(
            map_packet_groups(partitioned, ["address", "origin"], merge_group),
            last=F.max("origin"),
        )
        release(previous_counts)
        if not metrics["last"]:
            return counts


def _encode_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word hashes, each token's index into them, and each text's token count."""
    hashes, codes, lengths = dictionary_encode_words(texts)
    words, inverse = np.unique(
        np.append(hashes.view(np.int64), _END_OF_TEXT), return_inverse=True
    )
    return (
        words,
        inverse.astype(np.int32).take(
            np.insert(codes, np.cumsum(lengths), len(hashes))
        ),
        lengths + 1,
    )


def _compact_dictionary(
    values: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the ``values`` that ``codes`` does not reference and remap the codes to match."""
    used_codes = distinct(codes)
    code_map = np.empty(len(values), np.int32)
    code_map[used_codes] = np.arange(len(used_codes))
    return values.take(used_codes), code_map.take(codes).astype(np.int64)


def _encode_bigram_keys(
    word: np.ndarray, context: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    return word << len(contexts).bit_length() | context


def _merge_counts(partial_counts: Iterable[BigramCounts]) -> BigramCounts:
    def merge(parts: list[BigramCounts]) -> BigramCounts:
        words = distinct(np.concatenate([part.words for part in parts]))
        contexts = distinct(np.concatenate([part.contexts for part in parts]))
        keys = np.concatenate([part.keys_among(words, contexts) for part in parts])
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        counts = np.concatenate([part.counts for part in parts])[order]
        return BigramCounts(
            words, contexts, keys[order[starts]], np.add.reduceat(counts, starts)
        )

    buffer, n_entries = [], 0
    for partial in partial_counts:
        buffer.append(partial)
        n_entries += len(partial.keys)
        if n_entries > _ENTRIES_PER_MERGE:
            buffer, n_entries = [merge(buffer)], 0
    return merge(buffer)
