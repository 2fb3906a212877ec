"""Exact all-pairs comparison of the full shingle sets within each leaf, in tasks of bounded size.

Similar sets co-occur in many trees, so leaves anchored on the same set are compared as one batch, which
shuffles each set roughly once. Each task returns a spanning forest of its edges instead of all pairs.

A batch that is too large for one task is first compared with a pivot, its most central set. Sets that match
the pivot are already connected; only the rest are compared with the whole batch, block by block. A large
cluster of near-duplicates therefore takes linear time, and no edge that affects connectivity is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.evaluation import let
from tastemill.functions.hashing import hash_bucket
from tastemill.llm.batches import run_starts
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import release, stage

TASK_WEIGHT = 1 << 20

# A set's weight is its size plus this overhead, which bounds both the sets and the elements per task.
_WEIGHT_PER_SET = 256
_FEW_HOLDERS = 16
_COLUMNS_AT_ONCE = 2048


def find_similarity_edges(
    leaves: DataFrame,
    load_sets: Callable[[JoinSide], DataFrame],
    percent: int,
    leaf_size: int,
) -> DataFrame:
    """Return id pairs that connect all sets sharing a leaf with a Jaccard similarity of at least ``percent``.

    ``load_sets(ids)`` returns ``doc_id`` and the ``shingles`` array for the given ids. The result is staged.
    """
    aggregations = F.min("first").alias("home"), F.sum("size").alias("centrality")
    candidates = JoinSide.of(leaves.groupBy("doc_id").agg(*aggregations))
    sets = stage(load_sets(candidates))
    members = _batch_leaves(leaves, candidates, leaf_size)

    totals = members.groupBy("batch").agg(F.sum("weight").alias("total"))
    oversized = JoinSide.of(totals.filter(col("total") > TASK_WEIGHT).drop("total"))
    tiles = members.select("doc_id", col("batch").alias("tile"))
    pivot_edges = []
    if oversized.count:
        compared = _compare_to_pivots(
            oversized.onto(members, "batch", "semi", skewed=True),
            candidates,
            sets,
            percent,
        )
        tiles = _assign_tiles(compared).union(
            oversized.onto(members, "batch", "anti", skewed=True).select(
                "doc_id", "batch"
            )
        )
        pivot_edges = [compared.filter("settled").select("doc_id", "pivot")]

    def compare(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, percent)

    forests = (
        tiles.join(sets, "doc_id")
        .groupBy("tile")
        .applyInArrow(compare, "doc_id bigint, linked bigint")
    )
    edges = stage(reduce(DataFrame.union, pivot_edges, forests))
    release(candidates.rows, sets, members, oversized.rows)
    return edges


def _batch_leaves(leaves: DataFrame, candidates: JoinSide, leaf_size: int) -> DataFrame:
    """Assign one ``batch`` per anchor (``home``), unless its blocks would shuffle more data than separate leaves."""
    anchors = candidates.part(
        lambda df: df.select(col("doc_id").alias("first"), "home")
    )
    anchored = anchors.onto(leaves, "first", skewed=True).withColumn(
        "weight", col("n_shingles") + _WEIGHT_PER_SET
    )
    batch_weight = F.sum("weight")
    unbatched_cost = F.sum(col("weight") * col("count"))
    blockwise_cost = batch_weight * (2 * batch_weight / TASK_WEIGHT)
    by_anchor = anchored.groupBy("home", "doc_id", "weight").count().groupBy("home")
    is_sparse = (batch_weight > TASK_WEIGHT) & (blockwise_cost > unbatched_cost)
    sparse = JoinSide.of(
        by_anchor.agg(is_sparse.alias("is_sparse")).filter("is_sparse")
    )
    is_standalone = col("is_sparse") & (col("size") <= leaf_size)
    batch = when(is_standalone, col("node")).otherwise(xxhash64("home")).alias("batch")
    members = stage(
        sparse.onto(anchored, "home", "left", skewed=True)
        .select(batch, "doc_id", "weight")
        .distinct()
    )
    release(sparse.rows)
    return members


def _compare_to_pivots(
    members: DataFrame, candidates: JoinSide, sets: DataFrame, percent: int
) -> DataFrame:
    """Add each batch's ``pivot`` to ``members``, with a ``settled`` flag for the sets that match it."""
    most_central = F.max(struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    pivot_ids = JoinSide.of(
        candidates.onto(members, "doc_id").groupBy("batch").agg(most_central)
    )
    members = pivot_ids.onto(members, "batch", skewed=True)
    pairs = members.select("doc_id", "pivot").distinct()
    pivot_sets = JoinSide.of(
        pivot_ids.onto(sets.toDF("pivot", "pivot_shingles"), "pivot", "semi")
    )
    total_size = size("shingles").cast("bigint") + size("pivot_shingles")
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast(
        "bigint"
    )
    matches_pivot = let(
        intersection_size,
        lambda overlap: 100 * overlap >= percent * (total_size - overlap),
    ).alias("settled")
    match_flags = pivot_sets.onto(
        pairs.join(sets, "doc_id"), "pivot", skewed=True
    ).select("doc_id", "pivot", matches_pivot)
    compared = stage(members.join(match_flags, ["doc_id", "pivot"]))
    release(pivot_ids.rows, pivot_sets.rows)
    return compared


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` to every ``tile`` (block pair) of its block, skipping pairs where both match the pivot."""
    matches_pivot = col("settled")
    unmatched_blocks = col("loose_blocks")
    matched_blocks = col("settled_blocks")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) * 2 / TASK_WEIGHT
        )

    counts = members.groupBy("batch").agg(
        count_blocks(~matches_pivot), count_blocks(matches_pivot)
    )
    pending_batches = JoinSide.of(
        counts.toDF("batch", "loose_blocks", "settled_blocks").filter(
            unmatched_blocks > 0
        )
    )
    block = when(
        matches_pivot, unmatched_blocks + hash_bucket("doc_id", matched_blocks)
    ).otherwise(hash_bucket("doc_id", unmatched_blocks))
    other_blocks = sequence(
        lit(0),
        when(matches_pivot, unmatched_blocks).otherwise(
            unmatched_blocks + matched_blocks
        )
        - 1,
    )
    paired = pending_batches.onto(members, "batch", skewed=True).withColumn(
        "other", explode(other_blocks)
    )
    return paired.select(
        "doc_id",
        xxhash64("batch", least(block, "other"), greatest(block, "other")).alias(
            "tile"
        ),
    )


def _spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Link each set in a tile to the minimum id in its connected component, omitting self-loops."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(pc.list_flatten(tile["shingles"]).to_numpy(), sizes)
    roots = ids.copy()
    for row in range(1, len(ids)):
        overlap = overlaps[row, :row].astype(np.int64)
        matched_roots = roots[:row][
            100 * overlap >= percent * (sizes[:row] + sizes[row] - overlap)
        ]
        if len(matched_roots):
            roots[np.isin(roots, matched_roots)] = roots[row] = matched_roots.min()
    return pa.table({"doc_id": ids, "linked": roots}).filter(ids != roots)


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes, valid only below the diagonal.

    Rare elements are counted directly, and frequent ones by multiplying incidence matrices.
    """
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    doc_freqs = np.diff(run_starts(elements), append=len(elements))
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)

    is_rare = np.repeat((doc_freqs > 1) & (doc_freqs <= _FEW_HOLDERS), doc_freqs)
    rare_elements = elements[is_rare]
    rare_set_indices = set_indices[is_rare]
    for offset in range(1, min(_FEW_HOLDERS, len(sizes))):
        matches = np.flatnonzero(rare_elements[offset:] == rare_elements[:-offset])
        np.add.at(
            overlaps.ravel(),
            rare_set_indices[matches + offset] * np.int64(len(sizes))
            + rare_set_indices[matches],
            np.int32(1),
        )

    common_freqs = doc_freqs[doc_freqs > _FEW_HOLDERS]
    columns = np.repeat(np.arange(len(common_freqs)), common_freqs)
    rows = set_indices[np.repeat(doc_freqs > _FEW_HOLDERS, doc_freqs)]
    for first_column in range(0, len(common_freqs), _COLUMNS_AT_ONCE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_AT_ONCE]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return overlaps
