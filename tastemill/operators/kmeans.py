"""Full-batch and mini-batch k-means. Each pass is a single scan that sums the vectors per centre.

MLlib's estimator does not support custom initial centres, mini-batches or sharing a scan across
multiple initialisations; the jobs here need all three.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tastemill.errors import FitError
from tastemill.kernels.centres import (
    group_means_or_default,
    nearest_centre_indices,
    kmeans_plus_plus_centres,
)
from tastemill.kernels.rows import Rows, rows_from_arrow
from tastemill.operators.centres import (
    GroupStats,
    group_by_label,
    group_sums,
    sample_candidate_centres,
    with_nearest_centre,
)
from tastemill.operators.reductions import sum_over_tasks
from tastemill.operators.vector_table import VectorTable, sample_vectors

log = logging.getLogger(__name__)

MAX_ROUNDS = 100
BATCH_SIZE = 1000
BATCHES_PER_STEP = 10
START_SAMPLE = 1000
MOST_DRAWS = 30

# Convergence tolerance: the maximum fraction of vectors still changing cluster when a fit stops.
ROUND_TOLERANCE = 0.005
STEP_TOLERANCE = 0.02

# Minimum fraction of vectors that must be nearest to their own cluster's mean to accept a fit.
LEAST_SETTLED_FULL = 0.98
LEAST_SETTLED_MINIBATCH = 0.90


@dataclass(frozen=True)
class IterationStats:
    """Cluster statistics, cost and number of reassigned vectors from one scan with one set of centres."""

    clusters: GroupStats
    cost: float
    moved: int


@dataclass(frozen=True)
class KMeansResult:
    """The final ``centres`` and the statistics of the ``clusters`` assigned to them.

    ``settled`` is the fraction of vectors that are nearest to their own cluster's mean, and ``costs``
    holds the sum of squared distances for each iteration.
    """

    centres: np.ndarray
    clusters: GroupStats
    settled: float
    costs: list[float]

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, falling back to its centre if the cluster is empty."""
        return self.clusters.means(self.centres)


@dataclass(frozen=True)
class RunningCentres:
    """Centres maintained as running means, with ``sizes`` counting the vectors assigned to each so far."""

    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def starting_at(cls, centres: np.ndarray) -> RunningCentres:
        """Initialise from ``centres`` with no vectors assigned."""
        return cls(centres, np.zeros(len(centres), np.int64))

    def including(self, batch_stats: GroupStats) -> RunningCentres:
        """Return the centres updated with one batch's cluster statistics."""
        sizes = self.sizes + batch_stats.sizes
        return RunningCentres(
            group_means_or_default(
                self.centres * self.sizes[:, None] + batch_stats.sums,
                sizes,
                self.centres,
            ),
            sizes,
        )

    def after(self, batches: Iterable[VectorTable]) -> RunningCentres:
        """Assign ``batches`` in order, updating the centres after each, and return the final centres."""
        state = self
        for batch in batches if len(self.centres) else ():
            state = state.including(compute_cluster_stats(batch, state.centres))
        return state


def compute_cluster_stats(table: VectorTable, centres: np.ndarray) -> GroupStats:
    """Assign each vector to its nearest centre and return per-cluster statistics."""
    return _scan_runs(table, [(centres, None)])[0].clusters


def compute_global_stats(table: VectorTable) -> GroupStats:
    """Compute the table-wide sums needed for the global mean and the total sum of squares."""
    return compute_cluster_stats(table, np.zeros((1, table.width)))


def init_centres_from_sample(table: VectorTable, k: int, seed: int) -> np.ndarray:
    """Initialise mini-batch centres with k-means++ on ``max(START_SAMPLE, 3 * k)`` randomly sampled vectors."""
    sample = sample_vectors(
        table.rows, table.key, table.width, table.count, max(START_SAMPLE, 3 * k), seed
    )
    return kmeans_plus_plus_centres(sample, k, seed)


def init_centres_from_table(
    table: VectorTable, k: int, seeds: Sequence[int], trials: int = 1
) -> list[np.ndarray]:
    """Run k-means++ initialisation over all rows for each seed. The seeds share one pass per centre.

    If ``trials`` > 1, that many candidates are sampled for each centre, and a second pass selects the
    one with the lowest cost. This makes it very unlikely that small, distant clusters are missed.
    """
    initial_centres = [np.zeros((0, table.width)) for _ in seeds]
    for centre_idx in range(k):
        candidates = sample_candidate_centres(
            table, initial_centres, seeds, trials if centre_idx else 1
        )
        candidate_sets = [
            [np.vstack([selected, row]) for row in rows]
            for selected, rows in zip(initial_centres, candidates)
        ]
        best_indices = np.zeros(len(seeds), int)
        if candidates.shape[1] > 1:
            costs = [
                stats.cost
                for stats in _scan_runs(
                    table,
                    [
                        (centres, None)
                        for run_sets in candidate_sets
                        for centres in run_sets
                    ],
                )
            ]
            best_indices = np.reshape(costs, candidates.shape[:2]).argmin(axis=1)
        initial_centres = [
            run_sets[idx] for run_sets, idx in zip(candidate_sets, best_indices)
        ]
    return initial_centres


def full_kmeans(
    table: VectorTable,
    initial_centres: Sequence[np.ndarray],
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = ROUND_TOLERANCE,
) -> list[KMeansResult]:
    """Run full-batch k-means from each set of ``initial_centres``, sharing scans across runs.

    A run converges when the next iteration reassigns at most a fraction ``tolerance`` of the vectors.
    """
    centres = dict(enumerate(initial_centres))
    stats_by_run = dict(
        enumerate(_scan_runs(table, [(start, None) for start in initial_centres]))
    )
    costs = {run: [stats.cost] for run, stats in stats_by_run.items()}
    results: dict[int, KMeansResult] = {}
    for iteration in range(1, max_rounds + 1):
        means = {
            run: stats_by_run[run].clusters.means(centres[run])
            for run in centres
            if run not in results
        }
        if not means:
            break
        for run, next_stats in zip(
            means, _scan_runs(table, [(means[run], centres[run]) for run in means])
        ):
            reassigned_fraction = next_stats.moved / max(table.count, 1)
            log.debug(
                "run %d, round %d: cost %.6f, %.2f%% move",
                run,
                iteration,
                costs[run][-1],
                100 * reassigned_fraction,
            )
            if iteration < max_rounds:
                costs[run].append(next_stats.cost)
            if reassigned_fraction <= tolerance or iteration == max_rounds:
                results[run] = KMeansResult(
                    centres[run],
                    stats_by_run[run].clusters,
                    1 - reassigned_fraction,
                    costs[run],
                )
            centres[run], stats_by_run[run] = means[run], next_stats
    return [results[run] for run in centres]


def minibatch_kmeans(
    table: VectorTable,
    start: np.ndarray,
    batch_size: int = BATCH_SIZE,
    max_steps: int = MAX_ROUNDS,
    seed: int = 0,
) -> KMeansResult:
    """Run mini-batch k-means until convergence or ``max_steps``, then assign every row to a cluster.

    Batches are sampled from the whole table by key hash and update a single set of centres sequentially.
    One Spark job per batch would be dominated by overhead, so each step processes several batches.
    The weight of earlier steps decays so that poor initial assignments do not slow convergence.
    """
    state = RunningCentres.starting_at(start)
    previous_centres = None
    for step in range(max_steps):
        sample = table.drawn(BATCHES_PER_STEP * batch_size, seed * max_steps + step)
        state = RunningCentres(state.centres, state.sizes * step / (step + 6))
        stats = _process_minibatches(sample, state, previous_centres, batch_size)
        state, previous_centres = state.including(stats.clusters), state.centres
        log.debug(
            "step %d: cost %.6f, %d of %d vectors moved",
            step + 1,
            stats.cost,
            stats.moved,
            sample.count,
        )
        if stats.moved <= STEP_TOLERANCE * sample.count:
            break
    return full_kmeans(table, [state.centres], max_rounds=1)[0]


def fit_with_retries(
    table: VectorTable, k: int, seed: int, least_between: float, minibatch: bool = False
) -> KMeansResult:
    """Retry with new seeds until a fit is stable and its between-cluster sum of squares reaches ``least_between``.

    Raises ``FitError`` if no fit qualifies within ``MOST_DRAWS`` attempts.
    """
    min_stable_fraction = LEAST_SETTLED_MINIBATCH if minibatch else LEAST_SETTLED_FULL
    for attempt_seed in range(seed, seed + MOST_DRAWS):
        if minibatch:
            result = minibatch_kmeans(
                table,
                init_centres_from_sample(table, k, attempt_seed),
                seed=attempt_seed,
            )
        else:
            (result,) = full_kmeans(
                table, init_centres_from_table(table, k, [attempt_seed])
            )
        between_ss = result.clusters.between()
        if k == 1 or (
            result.settled >= min_stable_fraction and between_ss >= least_between - 1e-9
        ):
            return result
        log.info(
            "drawing again: %.1f%% settled, between-cluster squares %.3f",
            100 * result.settled,
            between_ss,
        )
    raise FitError(
        f"none of {MOST_DRAWS} starts gave clusters that are settled and well enough apart"
    )


def refine_labels(
    table: VectorTable,
    label_col: str,
    report_cost: Callable[[int, float], None] | None = None,
) -> DataFrame:
    """Run k-means to convergence from the per-label means, naming each cluster after its initial label.

    ``report_cost`` is called with each iteration's number and sum of squared distances.
    """
    label_stats = group_by_label(table, label_col)
    centres = means = label_stats.centres
    if label_stats.names:
        (result,) = full_kmeans(table, [label_stats.centres], tolerance=0)
        centres, means = result.centres, result.means
        for iteration, cost in enumerate(result.costs if report_cost else (), 1):
            report_cost(iteration, cost)
    return with_nearest_centre(table.rows, centres, means).withColumn(
        "cluster", label_stats.name_of(col("cluster"))
    )


def restarted_kmeans(table: VectorTable, k: int, runs: int, seed: int) -> DataFrame:
    """Return each row's ``cluster`` for every independently initialised ``run``, with the run's ``cost`` and ``is_best``."""
    results = full_kmeans(
        table,
        init_centres_from_table(
            table, k, range(seed, seed + runs), trials=2 + int(math.log(k))
        ),
    )
    costs = [result.clusters.within() for result in results]

    def get_run_assignments(run: int) -> DataFrame:
        return with_nearest_centre(table.rows, results[run].centres).select(
            lit(run + 1).alias("run"),
            table.key,
            "cluster",
            lit(costs[run]).alias("cost"),
            lit(run == costs.index(min(costs))).alias("is_best"),
        )

    return reduce(DataFrame.union, map(get_run_assignments, range(runs)))


def _scan_runs(
    table: VectorTable, runs: list[tuple[np.ndarray, np.ndarray | None]]
) -> list[IterationStats]:
    """Compute statistics for several runs in one scan. Each run is a pair of current and previous centres."""

    def compute_partial_sums(
        matrices: Iterator[Rows], runs: list
    ) -> Iterator[np.ndarray]:
        for rows in matrices:
            yield np.stack(
                [
                    _batch_sums(rows, centres, previous_centres)
                    for centres, previous_centres in runs
                ]
            )

    k = len(runs[0][0])
    return [
        _to_iteration_stats(sums)
        for sums in table.total(
            compute_partial_sums, (len(runs), k, table.width + 4), runs
        )
    ]


def _process_minibatches(
    sample: VectorTable,
    state: RunningCentres,
    previous_centres: np.ndarray | None,
    batch_size: int,
) -> IterationStats:
    """Sum statistics over consecutive mini-batches; ``moved`` compares the step's initial centres with ``previous_centres``."""
    width = sample.width

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch], model: tuple
    ) -> Iterator[np.ndarray]:
        initial_state, previous_centres = model
        current_state = initial_state
        chunks = [batch["vector"] for batch in batches]
        for start in range(0, sum(map(len, chunks)), batch_size):
            rows = rows_from_arrow(
                pa.chunked_array(chunks).slice(start, batch_size), width
            )
            sums = _batch_sums(rows, current_state.centres, None)
            sums[:, -1] = _batch_sums(rows, initial_state.centres, previous_centres)[
                :, -1
            ]
            current_state = current_state.including(_to_iteration_stats(sums).clusters)
            yield sums

    shape = (len(state.centres), width + 4)
    return _to_iteration_stats(
        sum_over_tasks(
            sample.rows,
            compute_partial_sums,
            shape,
            (state, previous_centres),
            sample.tasks,
        )
    )


def _batch_sums(
    rows: Rows, centres: np.ndarray, previous_centres: np.ndarray | None
) -> np.ndarray:
    """Return one row per centre: cluster sums, cost and the number of vectors reassigned since ``previous_centres``."""
    k = len(centres)
    distances = rows.squared_distances(centres)
    assignments = nearest_centre_indices(distances)
    reassigned = (
        assignments
        if previous_centres is None
        else assignments[
            assignments
            != nearest_centre_indices(rows.squared_distances(previous_centres))
        ]
    )
    costs = np.bincount(assignments, distances[np.arange(len(rows)), assignments], k)
    return np.column_stack(
        [group_sums(rows, assignments, k), costs, np.bincount(reassigned, minlength=k)]
    )


def _to_iteration_stats(sums: np.ndarray) -> IterationStats:
    return IterationStats(
        GroupStats.of(sums[:, :-2]), float(sums[:, -2].sum()), int(sums[:, -1].sum())
    )
