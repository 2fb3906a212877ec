"""Near-duplicate document clustering using a Chosen Path similarity join on word shingle sets.

Documents with identical shingle sets are deduplicated first. The trees are built from a compact MinHash
sketch of each remaining document, and full sets are built and compared only for documents that share a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tastemill.llm.batches import (
    HASH_MULTIPLIER,
    arrays_to_list_column,
    dictionary_encode_words,
    distinct,
    split_batches,
)
from tastemill.llm.chosen_path import NUM_MINHASHES, ChosenPathForest
from tastemill.llm.components import connected_components
from tastemill.llm.corpus import deduplicate_by_id, exclude_ids
from tastemill.llm.leaf_links import find_similarity_edges
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import release, stage

_TEXT_BYTES_PER_BATCH = 4 << 20
_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``words``-word shingles is at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Every match is verified against the full sets of 64-bit shingle hashes. A text shorter than the shingle
    width yields one shingle; a null text or one without words yields none and never matches. Duplicate ids
    are resolved by :func:`deduplicate_by_id`. Empty input returns no rows.
    """
    return _cluster_texts(
        deduplicate_by_id(docs.select("doc_id", "text")), config, forest
    )


def deduplicate(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_duplicate_clusters` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _cluster_texts(docs.select("doc_id", "text"), config, forest).filter(
            "not kept"
        ),
    )


def _cluster_texts(
    texts: DataFrame, config: SimilarityConfig, forest: ChosenPathForest
) -> DataFrame:
    sketches = stage(_minhash_sketches(texts, config.words, forest.seed))
    first_doc = F.min(struct("doc_id", "n_shingles", "tokens")).alias("first")
    by_fingerprint = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    representatives = stage(by_fingerprint.select("fingerprint", "copies", "first.*"))

    def build_shingle_sets(ids: JoinSide) -> DataFrame:
        return _build_shingle_table(ids.onto(texts, "doc_id", "semi"), config.words)

    with forest.leaves(
        representatives.select("doc_id", "n_shingles", "tokens"), config.percent / 100
    ) as leaves:
        edges = find_similarity_edges(
            leaves, build_shingle_sets, config.percent, forest.leaf_size
        )
    with_roots = representatives.join(
        connected_components(edges).toDF("doc_id", "root"), "doc_id", "left"
    )
    component_id = coalesce("root", "doc_id")
    clusters = JoinSide.of(
        with_roots.filter("copies > 1 or root is not null").select(
            "fingerprint", component_id.alias("root")
        )
    )
    release(representatives, edges)
    labelled = clusters.onto(sketches, "fingerprint", "left", skewed=True).withColumn(
        "component_id", component_id
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        "component_id",
        (component_id == col("doc_id")).alias("kept"),
    )


def _minhash_sketches(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """Compute each shingle set's size, 128-bit fingerprint and MinHash signature (``NUM_MINHASHES`` permutations)."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(NUM_MINHASHES, 1), dtype=np.uint32
        )
        | 1
    )
    inverses = np.array(
        [pow(int(multiplier), -1, 2**32) for multiplier in multipliers[:, 0]], np.uint32
    )

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        high_bits = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_CHUNK):
            min_hashes = np.minimum(
                min_hashes,
                (multipliers * high_bits[start : start + _SHINGLES_PER_CHUNK]).min(
                    axis=1
                ),
            )
        return (min_hashes * inverses >> 16).astype(np.int16)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            shingle_sets = _hash_shingles(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "tokens": arrays_to_list_column(
                        [compute_signature(shingles) for shingles in shingle_sets]
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, fingerprint binary, tokens array<smallint>",
    )


def _build_shingle_table(texts: DataFrame, width: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            shingle_sets = arrays_to_list_column(_hash_shingles(batch["text"], width))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "shingles": shingle_sets}
            )

    return texts.mapInArrow(shingle_partition, "doc_id bigint, shingles array<bigint>")


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    hashes, codes, lengths = dictionary_encode_words(texts)
    ends = np.cumsum(lengths)
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    padded = np.insert(hashes[codes], np.repeat(ends, width), 0)
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = (shingles + padded[offset : offset - width]) * HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
    starts = ends - lengths + width * np.arange(len(lengths))
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        distinct(shingles[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    ]
