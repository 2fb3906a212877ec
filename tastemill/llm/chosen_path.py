"""Random trees for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

A node samples about ``1 / similarity`` MinHash tokens and assigns each of its sets to one child per
sampled token, based on the token's value. Two sets at the similarity threshold thus share one node
per level on average, while dissimilar sets separate quickly. Branching stops once a node is small.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tastemill.functions.hashing import uniform_hash
from tastemill.operators.joins import JoinSide, lookup
from tastemill.sources.scratch import release, stage_with_metrics, staged

NUM_MINHASHES = 128
MAX_TREES = 100_000


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair at the threshold shares a node at the deepest level with probability ``recall``.

    Node sizes are counted every ``levels_per_count`` levels, for at most ``counts`` rounds. A node of up to
    ``leaf_size`` sets is a leaf, as is every node in the last round, regardless of size. Pairs in
    shallower leaves, and more similar pairs, are missed far less often.
    """

    recall: float = 0.999
    leaf_size: int = 256
    levels_per_count: int = 4
    counts: int = 3
    seed: int = 0

    def trees(self, similarity: float) -> int:
        """Return the number of trees needed for ``recall``. Raise ``ValueError`` if ``MAX_TREES`` is not enough.

        All trees sample the same tokens, so they are independent only conditional on the fraction of tokens
        a pair agrees on. The probability that all miss the pair is averaged over that binomial distribution.
        """
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_MINHASHES, count) for count in match_counts], float
        )
        probabilities = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (NUM_MINHASHES - match_counts)
        )
        extra_branch_prob, min_branches = math.modf(1 / similarity)
        survival_prob = 1.0
        for _ in range(self.levels_per_count * self.counts):
            miss_prob = 1 - match_counts / NUM_MINHASHES * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )

        def meets_recall(num_trees: int) -> bool:
            return probabilities @ (1 - survival_prob) ** num_trees <= 1 - self.recall

        if not meets_recall(MAX_TREES):
            raise ValueError(
                f"{NUM_MINHASHES} tokens cannot give a recall of {self.recall} at a similarity of {similarity}"
            )
        return bisect_left(range(MAX_TREES), True, lo=1, key=meets_recall)

    @contextmanager
    def leaves(self, sketches: DataFrame, similarity: float) -> Iterator[DataFrame]:
        """Yield the members of all leaves with at least two ``sketches`` (``doc_id``, ``n_shingles``, ``tokens``).

        Each row has ``doc_id`` and ``n_shingles``, plus its leaf's ``node``, ``size`` and minimum id (``first``).
        The rows stay staged until the context exits.
        """
        tree_ids = sequence(lit(1), lit(self.trees(similarity)))
        frontier = sketches.withColumn(
            "nodes",
            transform(tree_ids, lambda tree_id: xxhash64(lit(self.seed), tree_id)),
        )
        leaf_dfs, staged_dfs = [], []
        for remaining_rounds in reversed(range(self.counts)):
            members = self._descend(frontier, similarity)
            node_sizes = members.groupBy("node").agg(
                F.count("*").alias("size"), F.min("doc_id").alias("first")
            )
            should_split = (col("size") > self.leaf_size) & lit(remaining_rounds > 0)
            with staged(node_sizes.filter("size > 1")) as shared_nodes:
                assignments, metrics = stage_with_metrics(
                    lookup(members, node=shared_nodes), going_on=count_if(should_split)
                )
            staged_dfs.append(assignments)
            leaf_dfs.append(assignments.filter(~should_split))
            if not metrics["going_on"]:
                break
            oversized_nodes = JoinSide.of(
                assignments.filter(should_split)
                .groupBy("doc_id")
                .agg(collect_list("node").alias("nodes"))
            )
            staged_dfs.append(oversized_nodes.rows)
            frontier = oversized_nodes.onto(sketches, "doc_id")
        yield reduce(DataFrame.unionByName, leaf_dfs)
        release(*staged_dfs)

    def _descend(self, frontier: DataFrame, similarity: float) -> DataFrame:
        """Expand each set's ``nodes`` by ``levels_per_count`` levels and return one row per ``node`` reached."""
        members = frontier.withColumn("node", explode("nodes"))
        branch_ids = sequence(
            lit(1), floor(1 / similarity + uniform_hash("node", self.seed))
        )
        branch_hash = xxhash64("node", "pick")
        child = xxhash64(
            branch_hash, col("tokens")[pmod(branch_hash, NUM_MINHASHES).cast("int")]
        )
        for _ in range(self.levels_per_count):
            members = members.withColumn("pick", explode(branch_ids)).withColumn(
                "node", child
            )
        return members.select("node", "doc_id", "n_shingles")
