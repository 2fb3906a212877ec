"""Latent semantic analysis: the leading right singular vectors of an uncentred sparse matrix.

Each pass over the rows multiplies a whole block of vectors by the matrix and its transpose.
Block Krylov iteration needs about ten such passes, whereas MLlib's SVD processes one vector
at a time and needs hundreds. The driver holds only arrays of shape (directions, features).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tastemill.errors import FitError
from tastemill.kernels.rows import SparseRows, rows_from_arrow, matrix_to_list_array
from tastemill.operators.kmeans import compute_global_stats
from tastemill.operators.reductions import validate_model_size
from tastemill.operators.vector_table import VectorTable

EXTRA_DIRECTIONS = 20
MOST_BLOCKS_KEPT = 5
MAX_PASSES = 60
TOLERANCE = 1e-3
_NEGLIGIBLE = 1e-10


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model with orthonormal ``directions``, one per row; rows beyond the matrix's rank are zero.

    ``singular_values`` and the ``variances`` of the projections cover only the non-zero directions.
    """

    directions: np.ndarray
    singular_values: np.ndarray
    variances: np.ndarray
    total_variance: float

    def variance_ratios(self) -> list[float | None]:
        """Return each component's explained variance ratio; the ratios are ``None`` if all rows are equal."""
        is_defined = self.total_variance > _NEGLIGIBLE
        return [
            float(variance / self.total_variance) if is_defined else None
            for variance in self.variances
        ]

    def explained_percent(self) -> int | None:
        """Return the total explained variance as a percentage, rounded down."""
        ratios = self.variance_ratios()
        return None if None in ratios or not ratios else math.floor(100 * sum(ratios))

    def to_features(self, points: np.ndarray) -> np.ndarray:
        """Map points in the latent space back to the original feature space."""
        return points @ self.directions

    def project(self, rows: DataFrame) -> DataFrame:
        """Replace the sparse ``vector`` with its L2-normalised projection, or zeros, and add the projection's ``raw_length``."""
        broadcast_directions = rows.sparkSession.sparkContext.broadcast(self.directions)

        @arrow_udf("struct<raw_length double, vector array<double>>")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            points = rows_from_arrow(
                vectors, broadcast_directions.value.shape[1]
            ).project(broadcast_directions.value)
            norms = np.linalg.norm(np.ascontiguousarray(points), axis=1)
            is_nonzero = norms > _NEGLIGIBLE
            points = np.where(
                is_nonzero[:, None],
                points / np.maximum(norms, _NEGLIGIBLE)[:, None],
                0.0,
            )
            columns = [
                pa.array(np.minimum(norms * is_nonzero, 1.0)),
                matrix_to_list_array(points),
            ]
            return pa.StructArray.from_arrays(columns, ["raw_length", "vector"])

        return (
            rows.withColumn("_latent", project_vectors("vector"))
            .drop("vector")
            .select("*", "_latent.*")
            .drop("_latent")
        )


def fit_latent_space(
    table: VectorTable, components: int, seed: int, tolerance: float = TOLERANCE
) -> LatentSpace:
    """Fit a truncated SVD with ``components`` components to a table of sparse vectors with norm 1 or 0."""
    if components < 1:
        raise ValueError("a latent space needs at least one component")
    block_size = min(components + EXTRA_DIRECTIONS, table.width)
    validate_model_size((MOST_BLOCKS_KEPT * block_size, table.width))
    eigenvalues, eigenvectors = _leading_eigenvectors(
        table, components, block_size, seed, tolerance
    )

    # An eigenvector's sign is arbitrary; make its largest-magnitude entry positive to keep runs comparable.
    directions = np.zeros((components, table.width))
    for idx, direction in enumerate(eigenvectors):
        directions[idx] = direction * np.sign(direction[np.abs(direction).argmax()])

    global_stats = compute_global_stats(table)
    row_count = max(table.count, 1)
    variances = np.maximum(
        eigenvalues / row_count - (eigenvectors @ global_stats.means()[0]) ** 2, 0
    )
    return LatentSpace(
        directions, np.sqrt(eigenvalues), variances, global_stats.within() / row_count
    )


def _leading_eigenvectors(
    table: VectorTable, n_components: int, block_size: int, seed: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest non-zero eigenvalues of the Gram matrix, with their eigenvectors as rows.

    The basis is extended with the residuals of its Ritz vectors until each requested component's
    residual is small relative to its eigenvalue.
    """
    basis = gram_products = ritz_vectors = np.zeros((0, table.width))
    ritz_values = np.zeros(0)
    residuals = np.random.default_rng(seed).standard_normal((block_size, table.width))
    for _ in range(MAX_PASSES):
        block = _orthonormalise(residuals, basis)
        if not len(block):
            break
        basis = np.vstack([basis, block])
        gram_products = np.vstack([gram_products, _multiply_by_gram(table, block)])
        ritz_values, rotation = np.linalg.eigh(basis @ gram_products.T)
        ritz_values = ritz_values[::-1][:block_size]
        rotation = rotation.T[::-1].copy()
        ritz_vectors = rotation[:block_size] @ basis
        residuals = (
            rotation[:block_size] @ gram_products - ritz_values[:, None] * ritz_vectors
        )
        residual_norms = np.linalg.norm(residuals, axis=1)
        noise_floor = _NEGLIGIBLE * ritz_values[0]
        if np.all(
            residual_norms[:n_components]
            <= tolerance * ritz_values[:n_components] + noise_floor
        ):
            break
        residuals = (
            residuals[residual_norms > noise_floor]
            / residual_norms[residual_norms > noise_floor, None]
        )
        if len(basis) >= MOST_BLOCKS_KEPT * block_size:
            basis = rotation[: 2 * block_size] @ basis
            gram_products = rotation[: 2 * block_size] @ gram_products
    else:
        raise FitError(
            f"the latent directions have not converged after {MAX_PASSES} passes"
        )
    rank = min(
        n_components,
        np.count_nonzero(ritz_values > _NEGLIGIBLE * ritz_values.max(initial=0)),
    )
    return ritz_values[:rank], ritz_vectors[:rank]


def _orthonormalise(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``candidates`` against ``basis``, dropping dependent directions. A second pass removes rounding errors."""
    for _ in range(2):
        candidates = candidates - (candidates @ basis.T) @ basis
        eigenvalues, rotation = np.linalg.eigh(candidates @ candidates.T)
        is_independent = eigenvalues > _NEGLIGIBLE * eigenvalues.max(initial=1)
        candidates = (
            rotation[:, is_independent] / np.sqrt(eigenvalues[is_independent])
        ).T @ candidates
    return candidates


def _multiply_by_gram(table: VectorTable, directions: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        matrices: Iterator[SparseRows], directions: np.ndarray
    ) -> Iterator[np.ndarray]:
        for rows in matrices:
            yield rows.weighted_sums(rows.project(directions))

    return table.total(compute_partial_sums, directions.shape, directions)
