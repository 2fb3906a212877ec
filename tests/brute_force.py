"""Dense NumPy reference implementations of the library's algorithms. They share no code with the library."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd

from tastemill.queries import text_sql, training_sql
from tests.comparing import run_sql


def sql_to_pandas(sql: str, folder: str) -> pd.DataFrame:
    return run_sql(sql, folder).to_pandas()


def to_matrix(vectors, width: int) -> np.ndarray:
    return np.array(list(vectors), float).reshape(len(vectors), width)


def pivot(
    df: pd.DataFrame, row_ids, column_ids, row_key: str, column_key: str, value_col: str
) -> np.ndarray:
    matrix = np.zeros((len(row_ids), len(column_ids)))
    matrix[
        pd.Index(row_ids).get_indexer(df[row_key]),
        pd.Index(column_ids).get_indexer(df[column_key]),
    ] = df[value_col]
    return matrix


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.einsum("ij,ij->i", points, points)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(points, centres).round(9).argmin(axis=1)


def update_centres(
    points: np.ndarray, labels: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    points_by_cluster = (
        points[labels == cluster_idx] for cluster_idx in range(len(centres))
    )
    return np.array(
        [
            members.mean(axis=0) if len(members) else centre
            for members, centre in zip(points_by_cluster, centres)
        ]
    )


def group_means(points: np.ndarray, groups) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's group index and the mean of each group, treating null as its own group."""
    group_indices, unique_groups = pd.factorize(
        pd.Series(groups), sort=True, use_na_sentinel=False
    )
    return group_indices, update_centres(
        points, group_indices, np.zeros((len(unique_groups), points.shape[1]))
    )


def between_group_sum_of_squares(points: np.ndarray, groups) -> float:
    group_indices, means = group_means(points, groups)
    return float(
        np.bincount(group_indices) @ ((means - points.mean(axis=0)) ** 2).sum(axis=1)
    )


def total_sum_of_squares(points: np.ndarray) -> float:
    return float(len(points) * points.var(axis=0).sum())


def stable_assignment_ratio(points: np.ndarray, groups) -> float:
    group_indices, means = group_means(points, groups)
    distances = squared_distances(points, means)
    return float(
        np.mean(
            distances[np.arange(len(points)), group_indices]
            <= distances.min(axis=1) + 1e-9
        )
    )


def kmeans(
    points: np.ndarray, centres: np.ndarray, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    for _ in range(rounds):
        previous_labels = labels
        labels = find_nearest_centres(points, centres)
        centres = update_centres(points, labels, centres)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centres


def solve_factors(
    strengths: np.ndarray,
    fixed_factors: np.ndarray,
    reg: float = 0.1,
    alpha: float = 0.01,
) -> np.ndarray:
    """Solve for the factors that minimise the implicit-feedback loss per ``strengths`` row, given ``fixed_factors``."""
    factors = np.zeros((len(strengths), fixed_factors.shape[1]))
    gram = fixed_factors.T @ fixed_factors
    for row_idx, row in enumerate(strengths):
        positive_factors = fixed_factors[row > 0]
        confidence = alpha * row[row > 0]
        if len(positive_factors):
            normal_matrix = (
                gram
                + (positive_factors.T * confidence) @ positive_factors
                + reg * len(positive_factors) * np.eye(len(gram))
            )
            factors[row_idx] = np.linalg.solve(
                normal_matrix, (1 + confidence) @ positive_factors
            )
    return factors


def run_als(
    strengths: np.ndarray, users: np.ndarray, rounds: int, **setting
) -> tuple[np.ndarray, np.ndarray]:
    strengths_by_song = np.ascontiguousarray(strengths.T)
    for _ in range(rounds):
        songs = solve_factors(strengths_by_song, users, **setting)
        users = solve_factors(strengths, songs, **setting)
    return users, songs


def fit_factors(
    strengths: np.ndarray, rank: int = 10, rounds: int = 10, **setting
) -> tuple[np.ndarray, np.ndarray]:
    initial_factors = np.random.default_rng(7).standard_normal(
        (len(strengths), rank)
    ) / np.sqrt(rank)
    return run_als(strengths, initial_factors, rounds, **setting)


def implicit_loss(
    preferences: np.ndarray, users: np.ndarray, songs: np.ndarray
) -> float:
    penalty = preferences.sum(axis=1) @ (users**2).sum(axis=1) + preferences.sum(
        axis=0
    ) @ (songs**2).sum(axis=1)
    return float(
        ((1 + 0.01 * preferences) * (preferences - users @ songs.T) ** 2).sum()
        + 0.1 * penalty
    )


def get_top_k_ids(
    scores: np.ndarray, ids: np.ndarray, k: int, decimals: int | None = None
) -> list[list]:
    """Return each row's top ``k`` ids by score, excluding scores of -inf. ``ids`` must be in ascending order."""
    top_indices = np.argsort(
        -(scores if decimals is None else scores.round(decimals)), axis=1, kind="stable"
    )[:, :k]
    return [
        ids[indices[np.isfinite(row[indices])]].tolist()
        for row, indices in zip(scores, top_indices)
    ]


@dataclass
class Ratings:
    """Ratings with sorted indexes of their distinct user and song ids."""

    rows: pd.DataFrame
    user: str = "user_idx"
    song: str = "song_idx"

    def __post_init__(self) -> None:
        self.users, self.songs = (
            pd.Index(np.unique(self.rows[id_col])) for id_col in (self.user, self.song)
        )

    def matrix(self, value_col: str) -> np.ndarray:
        return pivot(self.rows, self.users, self.songs, self.user, self.song, value_col)

    def scores(
        self, users: np.ndarray, songs: np.ndarray, pairs_df: pd.DataFrame
    ) -> np.ndarray:
        """Score each user-song pair, returning NaN for an unknown user or song."""
        user_indices = self.users.get_indexer(pairs_df[self.user])
        song_indices = self.songs.get_indexer(pairs_df[self.song])
        return np.where(
            (user_indices >= 0) & (song_indices >= 0),
            (users[user_indices] * songs[song_indices]).sum(axis=1),
            np.nan,
        )


def load_split_ratings(folder: str) -> pd.DataFrame:
    return sql_to_pandas(training_sql.SPLIT_RATINGS, folder)


def load_saved_factors(folder: str, side: str) -> pd.DataFrame:
    factors_df = sql_to_pandas(f"SELECT * FROM {side}_factors ORDER BY 1", folder)
    return pd.DataFrame(
        to_matrix(factors_df.features, 10), index=factors_df[f"{side}_idx"]
    )


@dataclass
class Documents:
    """Documents sorted by id, with their categories and vectors. Vector columns follow the sorted ``features``."""

    ids: pd.Series
    categories: pd.Series
    features: np.ndarray
    vectors: np.ndarray

    @cached_property
    def svd(self) -> tuple[np.ndarray, np.ndarray]:
        """The 20 largest non-zero singular values and their right singular vectors."""
        eigenvalues, left_vectors = np.linalg.eigh(self.vectors @ self.vectors.T)
        top_indices = np.flatnonzero(eigenvalues > 1e-9)[::-1][:20]
        singular_values = np.sqrt(eigenvalues[top_indices])
        return (
            singular_values,
            (left_vectors[:, top_indices] / singular_values).T @ self.vectors,
        )

    def category_means(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = np.unique(self.categories.dropna())
        return names, np.array(
            [points[self.categories == name].mean(axis=0) for name in names]
        )


@cache
def documents(
    folder: str,
    posts: str = "SELECT * FROM posts",
    weights: str = text_sql.TFIDF_WEIGHTS,
) -> Documents:
    """Build document vectors by running the ``weights`` query with the ``posts`` query as its posts table."""
    posts_df = sql_to_pandas(
        f"SELECT post_id, category FROM ({posts}) ORDER BY post_id", folder
    )
    weights_df = sql_to_pandas(
        f"WITH chosen AS ({posts}) FROM (WITH posts AS (FROM chosen) FROM ({weights}))",
        folder,
    )
    features = np.unique(weights_df.iloc[:, 1])
    return Documents(
        posts_df.post_id,
        posts_df.category,
        features,
        pivot(weights_df, posts_df.post_id, features, *weights_df.columns),
    )
