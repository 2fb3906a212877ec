"""Tests for the NumPy kernels against dense arithmetic, using generated matrices with many zeros and ties."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

from tastemill.kernels.centres import kmeans_plus_plus_centres
from tastemill.kernels.rows import DenseRows, SparseRows, rows_from_arrow
from tastemill.kernels.terms import hashed_counts, vocabulary_counts
from tests import brute_force as brute

WIDTH = 7
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def matrices(*values, rows=st.integers(0, 30), columns=st.just(WIDTH)):
    return arrays(float, st.tuples(rows, columns), elements=st.sampled_from(values))


def to_sparse_rows(matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return SparseRows(
        np.count_nonzero(matrix, axis=1),
        col_indices,
        matrix[row_indices, col_indices],
        matrix.shape[1],
    )


@deterministic_settings
@given(matrices(0.0, 1.0, -2.5), matrices(0.0, 0.5, -3.0, rows=st.integers(1, 4)))
def test_sparse_and_dense_rows_match_matrix_arithmetic(matrix, centres):
    groups = np.arange(len(matrix)) % 3
    for rows in (to_sparse_rows(matrix), DenseRows(matrix)):
        assert_allclose(
            rows.squared_distances(centres), brute.squared_distances(matrix, centres)
        )
        assert_allclose(rows.sum_by(groups, 4), np.eye(4)[groups].T @ matrix)
        assert_array_equal(rows.take(slice(1, 5)).to_dense(), matrix[1:5])
    assert_allclose(
        to_sparse_rows(matrix).weighted_sums(to_sparse_rows(matrix).project(centres)),
        centres @ matrix.T @ matrix,
    )
    assert_array_equal(
        rows_from_arrow(to_sparse_rows(matrix).to_arrow()[1:], WIDTH).to_dense(),
        matrix[1:],
    )


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(["aa", "bb", "cc", "dd", "ee", "the", "日本"])))
)
def test_term_lists_are_converted_to_count_vectors(documents):
    term_lists = pa.array(documents, pa.list_(pa.string()))
    vocabulary = ["bb", "zz", "日本"]
    term_counts = vocabulary_counts(term_lists, pa.array(vocabulary)).to_dense()
    assert term_counts.tolist() == [
        [document.count(term) for term in vocabulary] for document in documents
    ]

    expected_buckets = np.zeros((len(documents), 2))
    for row, document in enumerate(documents):
        for digest in (
            hashlib.md5(term.encode()).hexdigest() for term in document if term != "the"
        ):
            expected_buckets[row, int(digest[:8], 16) % 2] += (-1) ** int(digest[8], 16)
    hashed_rows = hashed_counts(term_lists, 2, ["the"])
    assert_array_equal(hashed_rows.to_dense(), expected_buckets)
    assert hashed_rows.values.all()


def test_kmeans_plus_plus_selects_all_distinct_nonzero_vectors_first():
    sample = DenseRows(np.array([[0.0, 0]] * 50 + [[1, 0]] * 50 + [[0, 1]]))
    for seed in range(5):
        first, second, third, _ = kmeans_plus_plus_centres(sample, 4, seed).tolist()
        assert sorted([first, second]) == [[0, 1], [1, 0]] and third == [0, 0]
