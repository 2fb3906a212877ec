"""K-means initialisation, assignment and update steps for a single batch of vectors."""

from __future__ import annotations

import numpy as np

from tastemill.kernels.rows import Rows

# Round distances and similarities to this many decimals before comparing, so that floating-point
# summation order cannot affect tie-breaking.
TIE_DECIMALS = 9


def nearest_centre_indices(distances: np.ndarray) -> np.ndarray:
    """Return the column index of each row's minimum distance, breaking ties by lowest index."""
    return np.round(distances, TIE_DECIMALS).argmin(axis=1)


def group_means_or_default(
    sums: np.ndarray, counts: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    """Return the mean of each group, or ``default`` for empty groups."""
    has_members = (counts > 0)[:, None]
    return np.where(
        has_members, sums / np.where(has_members, counts[:, None], 1), default
    )


def kmeans_plus_plus_centres(sample: Rows, k: int, seed: int) -> np.ndarray:
    """Sample ``k`` centres with k-means++, weighting rows by squared distance to the nearest chosen centre.

    Zero vectors are sampled last. With sparse unit vectors, almost every row is closer to the origin
    than to any other row, so a centre at the origin would leave the other clusters nearly empty.
    """
    rng = np.random.default_rng(seed)
    centres = np.zeros((k, sample.width))
    is_nonzero = sample.squared_lengths() > 0
    distances = np.ones(len(sample))
    for i in range(k if len(sample) else 0):
        weights = next(
            weights
            for weights in (distances * is_nonzero, distances, np.ones(len(sample)))
            if weights.any()
        )
        sampled_idx = rng.choice(len(sample), size=1, p=weights / weights.sum())
        centres[i] = sample.take(sampled_idx).to_dense()[0]
        new_distances = np.round(
            sample.squared_distances(centres[[i]])[:, 0], TIE_DECIMALS
        )
        distances = np.minimum(distances, new_distances) if i else new_distances
    return centres
