"""Tests for k-means, latent semantic analysis (LSA) and clustering metrics on vectors with known results."""

from itertools import combinations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tastemill.errors import FitError
from tastemill.operators import kmeans, lsa, vector_table
from tastemill.operators.centres import sample_initial_centres
from tastemill.operators.cluster_quality import (
    clustering_agreement_metrics,
    sampled_silhouettes,
    squared_silhouettes,
)
from tastemill.operators.features import Corpus, Vocabulary
from tastemill.operators.kmeans import (
    fit_with_retries,
    full_kmeans,
    minibatch_kmeans,
    init_centres_from_sample,
    refine_labels,
)
from tastemill.operators.lsa import fit_latent_space
from tastemill.operators.vector_table import VectorTable
from tests import brute_force as brute
from tests.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def dense(table):
    def make_dense_table(points, labels=None, partitions=3):
        labels = [None] * len(points) if labels is None else labels
        df = table(
            zip(range(len(points)), labels, points),
            "key bigint, label int, vector array<double>",
        )
        return VectorTable.of(df.repartition(partitions), "key", len(points[0]))

    return make_dense_table


@pytest.fixture(scope="module")
def sparse(table):
    def make_sparse_table(matrix):
        rows = (
            (key, {"indices": np.flatnonzero(row), "values": row[row != 0]})
            for key, row in enumerate(matrix)
        )
        schema = "key bigint, vector struct<indices array<int>, values array<double>>"
        return VectorTable.of(table(rows, schema), "key", matrix.shape[1])

    return make_sparse_table


@pytest.fixture(scope="module")
def blobs():
    labels = np.arange(300) % 3
    return (
        3 * np.eye(3)[labels] + np.random.default_rng(0).standard_normal((300, 3)),
        labels,
    )


def test_kmeans_runs_with_shared_scans_match_independent_runs(dense, blobs):
    points, _ = blobs
    initialisations = [
        points[:3],
        points[[0, 3, 6]],
        np.array([points[0], points[1], [99, 99, 99]]),
    ]
    for initial_centres, fit in zip(
        initialisations, full_kmeans(dense(points), initialisations, tolerance=0)
    ):
        clusters, centres = brute.kmeans(points, initial_centres)
        assert_allclose(fit.means, centres)
        assert (
            fit.clusters.sizes.tolist() == np.bincount(clusters, minlength=3).tolist()
            and fit.settled == 1
        )


def test_minibatch_kmeans_approximates_full_kmeans(dense, blobs):
    points, _ = blobs
    clusters, _ = brute.kmeans(points, points[:3])
    fit = minibatch_kmeans(dense(points), points[:3], batch_size=20)
    assert (
        fit.settled >= 0.97
        and fit.clusters.between()
        >= 0.99 * brute.between_group_sum_of_squares(points, clusters)
    )


def test_reported_cost_is_non_increasing(dense, blobs):
    costs = {}
    refine_labels(
        dense(blobs[0], np.arange(300) // 100), "label", report_cost=costs.__setitem__
    )
    assert list(costs) == list(range(1, len(costs) + 1)) and len(costs) > 2
    assert (np.diff(list(costs.values())) <= 1e-9).all()


def test_initial_centres_depend_on_seed_but_not_partitioning(dense, blobs):
    single_partition = dense(blobs[0], partitions=1)
    multi_partition = dense(blobs[0], partitions=5)
    assert np.array_equal(
        init_centres_from_sample(single_partition, 3, seed=1),
        init_centres_from_sample(multi_partition, 3, seed=1),
    )
    assert not np.array_equal(
        init_centres_from_sample(single_partition, 3, seed=1),
        init_centres_from_sample(single_partition, 3, seed=2),
    )
    assert sample_initial_centres(
        single_partition, 3, seed=1
    ) == sample_initial_centres(multi_partition, 3, seed=1)


def test_sampled_centres_are_distinct_and_include_rare_outliers(dense):
    centres = dict(
        sample_initial_centres(dense([[0.0]] * 500 + [[10.0], [-10.0]]), 4, seed=0)
    )
    assert len(centres) == 3 and {500, 501} < set(centres)


def test_fit_raises_when_no_initialisation_meets_thresholds(dense, monkeypatch):
    monkeypatch.setattr(kmeans, "MOST_DRAWS", 2)
    with pytest.raises(FitError, match="none of 2 starts"):
        fit_with_retries(dense([[0.0], [0.0], [4.0]]), k=2, seed=0, least_between=1e9)


def test_restarts_find_small_distant_clusters(dense):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((50_015, 10))
    points[50_000:] += 200 * np.repeat(np.eye(3, 10), 5, axis=0)
    reference_clusters, _ = brute.kmeans(
        points, points[[0, 1, 2, 3, 4, 50_000, 50_005, 50_010]], rounds=10
    )
    best_run = (
        kmeans.restarted_kmeans(dense(points), k=8, runs=5, seed=42)
        .filter("is_best")
        .first()
    )
    assert best_run.cost <= 1.25 * (
        brute.total_sum_of_squares(points)
        - brute.between_group_sum_of_squares(points, reference_clusters)
    )


def test_minibatch_kmeans_is_independent_of_task_count(dense, blobs, monkeypatch):
    monkeypatch.setattr(vector_table, "ENTRIES_WORTH_A_TASK", 1)
    tables = [dense(blobs[0], partitions=partitions) for partitions in (1, 8)]
    assert [table.tasks for table in tables] == [1, 8]
    single_task_fit, multi_task_fit = (
        minibatch_kmeans(
            table, init_centres_from_sample(table, 3, seed=1), batch_size=20, seed=1
        )
        for table in tables
    )
    assert np.array_equal(single_task_fit.centres, multi_task_fit.centres)
    assert np.array_equal(
        *(kmeans.init_centres_from_table(table, 3, seeds=[1, 2]) for table in tables)
    )


def test_lsa_raises_when_not_converged(sparse, monkeypatch):
    monkeypatch.setattr(lsa, "MAX_PASSES", 1)
    with pytest.raises(FitError, match="not converged"):
        fit_latent_space(
            sparse(np.random.default_rng(1).random((80, 90))), components=4, seed=0
        )


def test_latent_space_matches_dense_svd(sparse):
    rng = np.random.default_rng(1)
    matrix = rng.random((200, 300)) * (rng.random((200, 300)) < 0.05)
    matrix = np.vstack(
        [matrix / np.linalg.norm(matrix, axis=1, keepdims=True), np.zeros((5, 300))]
    )
    latent_space = fit_latent_space(sparse(matrix), components=4, seed=0)
    assert_allclose(
        latent_space.singular_values,
        np.linalg.svd(matrix, compute_uv=False)[:4],
        rtol=1e-4,
    )
    assert_allclose(
        latent_space.directions @ latent_space.directions.T, np.eye(4), atol=1e-9
    )
    assert_allclose(
        latent_space.variance_ratios(),
        (matrix @ latent_space.directions.T).var(axis=0) / matrix.var(axis=0).sum(),
    )


def test_coordinates_beyond_matrix_rank_are_zero(sparse):
    vectors = sparse(np.array([[0.6, 0.8, 0]] * 3))
    latent_space = fit_latent_space(vectors, components=5, seed=0)
    assert (
        latent_space.variance_ratios() == [None]
        and latent_space.explained_percent() is None
    )
    assert_allclose(
        latent_space.project(vectors.rows).first()["vector"], [1, 0, 0, 0, 0]
    )


@pytest.mark.parametrize(
    ("labels", "clusters", "expected"),
    [
        ([0, 0, 1, 1, None], [7, 7, 3, 3, 3], (4, 1, 1, 1, 1)),
        ([0, 0, 1, 1], [0, 1, 0, 1], (4, 0, 0, 0, -0.5)),
        ([0, 0, 1, 1], [0, 0, 1, 2], (4, 1, 2 / 3, 0.8, 4 / 7)),
        ([0, 0, 1, 1], [5, 5, 5, 5], (4, 0, 1, 0, 0)),
        ([0, 0, 0], [5, 5, 5], (3, 1, 1, 1, 1)),
        ([0, 1, 2], [2, 0, 1], (3, 1, 1, 1, 1)),
    ],
)
def test_clustering_agreement_metrics(table, labels, clusters, expected):
    metrics = clustering_agreement_metrics(
        table(zip(labels, clusters), "label int, cluster int"), "label"
    ).first()
    assert tuple(metrics) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("silhouettes", "power"), [(sampled_silhouettes, 1), (squared_silhouettes, 2)]
)
def test_silhouettes_match_brute_force(dense, silhouettes, power):
    points = [
        [0.0, 1],
        [1, 1],
        [1, 3],
        [5, 5],
        [6, 5],
        [9, 0],
        [0.1, 0.7],
        [0.1, 0.7],
        [0.1, 0.7],
        [0.1, 0.7],
    ]
    labels = np.array([0, 0, 0, 1, 1, 2, 3, 3, 3, 4])
    distances = np.zeros((10, 10))
    for i, j in combinations(range(10), 2):
        distances[i, j] = distances[j, i] = (
            np.linalg.norm(np.subtract(points[i], points[j])) ** power
        )

    def compute_silhouette(row):
        same_cluster = labels == labels[row]
        intra_dist = distances[row, same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[row, labels == other_label].mean()
            for other_label in set(labels[~same_cluster])
        )
        return (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if same_cluster.sum() > 1 and max(intra_dist, inter_dist)
            else 0
        )

    expected = sorted(
        (label, compute_silhouette(row)) for row, label in enumerate(labels)
    )
    assert_allclose(
        collect_sorted_tuples(silhouettes(dense(points, labels), "label")),
        expected,
        atol=1e-9,
    )


def test_vocabulary_bounds_are_inclusive_and_ties_break_lexicographically(table):
    texts = ["bb aa cc cc the too", "bb aa cc the too", "once once once once too", None]
    documents_df = table(zip(texts), "text string")

    def fit_vocabulary_terms(stop_words, n_features):
        return Vocabulary.fit(
            Corpus.of(documents_df, "text", stop_words), n_features
        ).terms.to_pylist()

    assert fit_vocabulary_terms([], 10) == ["aa", "bb", "cc", "the"]
    assert fit_vocabulary_terms(["the", "aa"], 10) == ["bb", "cc"]
    assert fit_vocabulary_terms([], 2) == ["aa", "cc"]
