"""Cluster centres: compute them from labels, sample them, and assign vectors to them.

Centres are stored as a matrix of shape (groups, width). Its size does not depend on the number of
vectors and is validated before it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, log, min_by, struct

from tastemill.errors import ModelTooLargeError
from tastemill.functions.evaluation import array_literal
from tastemill.functions.hashing import uniform_hash
from tastemill.kernels.centres import group_means_or_default, nearest_centre_indices
from tastemill.kernels.rows import Rows, rows_from_arrow
from tastemill.operators.reductions import validate_model_size, sum_over_tasks
from tastemill.operators.vector_table import VectorTable

MOST_GROUPS = 10_000

_SAME_PLACE = 1e-9


def group_sums(rows: Rows, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Compute a batch's partial :class:`GroupStats`: vector sum, count and sum of squared norms per group."""
    sizes = np.bincount(group_ids, minlength=n_groups)
    squared_lengths = np.bincount(group_ids, rows.squared_lengths(), n_groups)
    return np.column_stack([rows.sum_by(group_ids, n_groups), sizes, squared_lengths])


@dataclass(frozen=True)
class GroupStats:
    """Sufficient statistics for each group of vectors."""

    sums: np.ndarray
    sizes: np.ndarray
    squared_lengths: np.ndarray

    @classmethod
    def of(cls, totals: np.ndarray) -> GroupStats:
        """Build the statistics from the summed output of :func:`group_sums`."""
        return cls(totals[:, :-2], totals[:, -2].astype(np.int64), totals[:, -1])

    def means(self, fallback: np.ndarray | float = 0.0) -> np.ndarray:
        """Return each group's mean, or ``fallback`` for an empty group."""
        return group_means_or_default(self.sums, self.sizes, fallback)

    def scatter(self) -> np.ndarray:
        """Return each group's sum of squared distances from its mean."""
        return np.maximum(
            self.squared_lengths - np.einsum("ij,ij->i", self.sums, self.means()), 0
        )

    def within(self) -> float:
        """Return the within-group sum of squares, which k-means minimises."""
        return math.fsum(self.scatter())

    def between(self) -> float:
        """Return the between-group sum of squares: the part of the total explained by the grouping."""
        offsets = self.means() - self.sums.sum(axis=0) / max(self.sizes.sum(), 1)
        return math.fsum(self.sizes * np.einsum("ij,ij->i", offsets, offsets))


@dataclass(frozen=True)
class LabelGroupStats:
    """Vector statistics per label. ``groups`` is ordered like ``names``, with a final group for unlabelled vectors."""

    names: list
    name_type: str
    groups: GroupStats

    @property
    def centres(self) -> np.ndarray:
        """The mean vector of each label."""
        return self.groups.means()[:-1]

    def name_of(self, place: Column) -> Column:
        """Return the label at index ``place`` in ``names``."""
        return array_literal(self.names, f"array<{self.name_type}>")[place]


def group_by_label(table: VectorTable, label_col: str) -> LabelGroupStats:
    """Aggregate the vectors by label, in ascending label order."""
    label_rows = (
        table.rows.select(label_col)
        .dropna()
        .distinct()
        .orderBy(label_col)
        .limit(MOST_GROUPS + 1)
        .collect()
    )
    if len(label_rows) > MOST_GROUPS:
        raise ModelTooLargeError(
            f"{label_col} has more than {MOST_GROUPS} values, too many to give each a centre"
        )
    labels = [row[label_col] for row in label_rows]
    width = table.width

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch], labels: list
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            group_ids = pc.index_in(
                batch[label_col], pa.array(labels, batch[label_col].type)
            ).fill_null(len(labels))
            yield group_sums(
                rows_from_arrow(batch["vector"], width),
                group_ids.to_numpy(),
                len(labels) + 1,
            )

    labelled = table.rows.select(label_col, "vector").coalesce(table.tasks)
    totals = sum_over_tasks(
        labelled,
        compute_partial_sums,
        (len(labels) + 1, width + 2),
        labels,
        table.tasks,
    )
    return LabelGroupStats(
        labels,
        table.rows.schema[label_col].dataType.simpleString(),
        GroupStats.of(totals),
    )


def with_nearest_centre(
    rows: DataFrame, centres: np.ndarray, reference_centres: np.ndarray | None = None
) -> DataFrame:
    """Add ``cluster``, the index of the centre nearest to ``vector``, and the ``squared_distance`` to it.

    If ``reference_centres`` is given, the distance is measured to its centre at the same index. Returns
    no rows if ``centres`` is empty. Supports streaming DataFrames and requires no shuffle.
    """
    validate_model_size(centres.shape)
    broadcast_centres = rows.sparkSession.sparkContext.broadcast(
        (centres, reference_centres)
    )

    @arrow_udf("struct<cluster int, squared_distance double>")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        centres, reference_centres = broadcast_centres.value
        matrix = rows_from_arrow(vectors, centres.shape[1])
        distances = matrix.squared_distances(centres)
        clusters = nearest_centre_indices(distances)
        if reference_centres is not None:
            distances = matrix.squared_distances(reference_centres)
        columns = [
            pa.array(clusters, pa.int32()),
            pa.array(distances[np.arange(len(matrix)), clusters]),
        ]
        return pa.StructArray.from_arrays(columns, ["cluster", "squared_distance"])

    assignable = rows.filter(lit(len(centres) > 0))
    return assignable.withColumn("_nearest", find_nearest_centre("vector")).select(
        *rows.columns, "_nearest.*"
    )


def sample_candidate_centres(
    table: VectorTable,
    centres_by_run: Sequence[np.ndarray],
    seeds: Sequence[int],
    trials: int,
) -> np.ndarray:
    """Sample ``trials`` vectors per run, weighted by squared distance to the run's nearest centre.

    Each row gets an exponential sampling key with that distance as its rate, and each task emits only its
    minimum per trial. Zero vectors rank after nonzero ones, since among sparse unit vectors a centre at the
    origin would empty the other clusters; existing centres rank last. An empty table returns zeros.
    """
    width = table.width
    n_centres = len(centres_by_run[0])
    validate_model_size((len(centres_by_run), n_centres + trials, width))
    broadcast_centres = table.rows.sparkSession.sparkContext.broadcast(centres_by_run)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_by_trial: dict[int, tuple] = {}
        for batch in batches:
            rows = rows_from_arrow(batch["vector"], width)
            exponential_draws = rows_from_arrow(
                batch["delays"], len(seeds) * trials
            ).to_dense()
            is_zero = rows.squared_lengths() == 0
            for run, centres in enumerate(broadcast_centres.value):
                weights = (
                    rows.squared_distances(centres).min(axis=1)
                    if n_centres
                    else np.ones(len(rows))
                )
                tiers = np.where(weights > _SAME_PLACE, is_zero, 2)
                for trial_id in range(run * trials, (run + 1) * trials):
                    sampling_keys = exponential_draws[:, trial_id] / np.maximum(
                        weights, _SAME_PLACE
                    )
                    best_index = np.where(
                        tiers == tiers.min(), sampling_keys, np.inf
                    ).argmin()
                    candidate = (
                        int(tiers[best_index]),
                        float(sampling_keys[best_index]),
                        rows.take([best_index]).to_dense().tobytes(),
                    )
                    best_by_trial[trial_id] = min(
                        candidate, best_by_trial.get(trial_id, candidate)
                    )
        if best_by_trial:
            yield pa.record_batch(
                [list(best_by_trial), *map(list, zip(*best_by_trial.values()))],
                ["race", "tier", "time", "row"],
            )

    uniform_draws = (
        uniform_hash(struct(table.key, lit([n_centres, trial])), seed)
        for seed in seeds
        for trial in range(trials)
    )
    candidates = table.rows.select(
        "vector", array(*(-log(draw) for draw in uniform_draws)).alias("delays")
    )
    partition_minima = candidates.coalesce(table.tasks).mapInArrow(
        sample_partition, "race bigint, tier bigint, time double, row binary"
    )
    sampled_vectors = np.zeros((len(seeds) * trials, width))
    for trial_id, vector_bytes in (
        partition_minima.groupBy("race")
        .agg(min_by("row", struct("tier", "time")))
        .collect()
    ):
        sampled_vectors[trial_id] = np.frombuffer(vector_bytes)
    broadcast_centres.destroy()
    return sampled_vectors.reshape(len(seeds), trials, width)


def sample_initial_centres(
    table: VectorTable, k: int, seed: int
) -> list[tuple[object, float | None]]:
    """Sample ``k`` rows from the whole table using k-means++ initialisation, with one pass per centre.

    Returns each row's key and its squared distance to the nearest earlier centre. Each row gets an exponential
    sampling key with that distance as its rate, so the minimum is an exact weighted sample and each task
    emits only one row. Returns fewer than ``k`` rows if there are not enough distinct vectors.
    """
    rows = table.rows.coalesce(table.tasks)
    samples = []
    centres = np.zeros((0, table.width))
    for iteration in range(k):
        if iteration:
            candidates = with_nearest_centre(rows, centres).filter(
                col("squared_distance") > _SAME_PLACE
            )
        else:
            candidates = rows.withColumn("squared_distance", lit(1.0))
        sampling_key = -log(uniform_hash(table.key, seed + iteration)) / col(
            "squared_distance"
        )
        selected = (
            candidates.select(table.key, "vector", "squared_distance")
            .orderBy(sampling_key, table.key)
            .limit(1)
            .toArrow()
        )
        if not selected.num_rows:
            break
        samples.append(
            (
                selected[table.key][0].as_py(),
                selected["squared_distance"][0].as_py() if iteration else None,
            )
        )
        centres = np.vstack(
            [centres, rows_from_arrow(selected["vector"], table.width).to_dense()]
        )
    return samples
