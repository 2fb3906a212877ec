"""Vectorisation, clustering and cluster evaluation for categorised posts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.concurrency import run_concurrently
from tastemill.operators.centres import (
    LabelGroupStats,
    group_by_label,
    with_nearest_centre,
)
from tastemill.operators.cluster_quality import (
    clustering_agreement_metrics,
    top_terms_by_centre,
    sampled_silhouettes,
    silhouette_by_label,
)
from tastemill.operators.features import Corpus, Features, Vocabulary
from tastemill.operators.kmeans import KMeansResult, fit_with_retries
from tastemill.operators.lsa import LatentSpace, fit_latent_space
from tastemill.operators.vector_table import VectorTable

QUALITY_METRICS = (
    "homogeneity",
    "completeness",
    "v_measure",
    "adjusted_rand",
    "silhouette",
)

# A clustering must explain at least this fraction of the variance that the categories explain.
MIN_CATEGORY_VARIANCE_RATIO = 0.5


def build_post_corpus(
    posts: DataFrame, stop_words: Sequence[str], categories: Sequence[str] = ()
) -> Corpus:
    """Tokenise the posts in ``categories``, or all posts if no categories are given."""
    if categories:
        posts = posts.filter(col("category").isin(*categories))
    return Corpus.of(posts.select("post_id", "category", "body"), "body", stop_words)


@dataclass(frozen=True)
class PostSpace:
    """A ``table`` of post vectors with their ``features`` and, after dimensionality reduction, their ``latent`` space."""

    table: VectorTable
    features: Features
    latent: LatentSpace | None = None

    @classmethod
    def of(cls, corpus: Corpus, features: Features) -> PostSpace:
        """Vectorise a corpus returned by :func:`build_post_corpus`."""
        return cls(
            VectorTable.of(corpus.vectors(features), "post_id", features.width),
            features,
        )

    @classmethod
    def tfidf(cls, corpus: Corpus) -> PostSpace:
        """Fit a vocabulary on the corpus and convert the posts to TF-IDF vectors."""
        return cls.of(corpus, Vocabulary.fit(corpus))

    def reduced(self, n_components: int, seed: int) -> PostSpace:
        """Reduce the posts to L2-normalised LSA vectors with ``n_components`` dimensions."""
        latent = fit_latent_space(self.table, n_components, seed)
        return PostSpace(
            VectorTable.of(latent.project(self.table.rows), "post_id", n_components),
            self.features,
            latent,
        )

    @cached_property
    def categories(self) -> LabelGroupStats:
        """Per-category statistics of the post vectors."""
        return group_by_label(self.table, "category")

    def cluster(self, minibatch: bool, seed: int) -> KMeansResult:
        """Fit k-means with as many clusters as categories. Labels set the acceptance threshold but are not used in fitting."""
        min_between_ss = MIN_CATEGORY_VARIANCE_RATIO * self.categories.groups.between()
        return fit_with_retries(
            self.table,
            max(len(self.categories.names), 1),
            seed,
            min_between_ss,
            minibatch,
        )

    def assigned(self, result: KMeansResult) -> VectorTable:
        """Assign each post to the ``cluster`` of its nearest centre. Assignments are cheaper to recompute than to store."""
        return replace(
            self.table, rows=with_nearest_centre(self.table.rows, result.centres)
        )

    def top_terms(self, centres: np.ndarray) -> list[list[tuple[str, float]]] | None:
        """Return each centre's top terms and weights, or ``None`` for hashed features, which have no vocabulary."""
        if not isinstance(self.features, Vocabulary):
            return None
        return top_terms_by_centre(
            self.latent.to_features(centres) if self.latent else centres, self.features
        )


def compute_quality_metrics(clustered_posts: VectorTable) -> dict[str, float | None]:
    """Compute ``QUALITY_METRICS``: four measures of agreement with the categories, and the sampled silhouette score."""
    agreement_row, silhouette_row = run_concurrently(
        clustered_posts.rows.sparkSession,
        lambda: clustering_agreement_metrics(clustered_posts.rows, "category").first(),
        lambda: silhouette_by_label(
            sampled_silhouettes(clustered_posts, "cluster"), "cluster"
        ).first(),
    )
    metrics = {
        **agreement_row.asDict(),
        "silhouette": silhouette_row and silhouette_row["overall_silhouette"],
    }
    return {name: metrics[name] for name in QUALITY_METRICS}
