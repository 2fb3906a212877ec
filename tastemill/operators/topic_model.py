"""A fitted vocabulary and labelled cluster centres for assigning new documents without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.functions.evaluation import array_literal
from tastemill.kernels.rows import rows_from_arrow
from tastemill.operators.centres import with_nearest_centre
from tastemill.operators.features import Corpus, Vocabulary
from tastemill.operators.post_space import PostSpace, build_post_corpus
from tastemill.sources.store import VersionedStore, Version, publish
from tastemill.sources.tables import small_table

_VOCABULARY_SCHEMA = "term string, idf double"
_CENTRES_SCHEMA = "cluster string, centre array<double>"


@dataclass(frozen=True)
class TopicModel:
    """A nearest-centroid model: TF-IDF ``centres`` over a ``vocabulary``, one per label in the sorted ``names``."""

    vocabulary: Vocabulary
    names: list[str]
    centres: np.ndarray

    @classmethod
    def from_categories(cls, posts: DataFrame, stop_words: Sequence[str]) -> TopicModel:
        """Fit the vocabulary on ``posts`` and use each category's mean vector as its centre."""
        space = PostSpace.tfidf(build_post_corpus(posts, stop_words))
        return cls(space.features, space.categories.names, space.categories.centres)

    def assign(self, posts: DataFrame) -> DataFrame:
        """Return the nearest centre's name and squared distance for each post, in batch or streaming mode.

        Stop word removal is unnecessary because the vocabulary already excludes stop words.
        """
        vectors = Corpus.of(posts.select("post_id", "body"), "body").vectors(
            self.vocabulary
        )
        label = array_literal(self.names, "array<string>")[col("cluster")]
        return with_nearest_centre(vectors, self.centres).select(
            "post_id", label.alias("cluster"), "squared_distance"
        )

    def save(self, spark: SparkSession, path: str, mode: str = "error") -> Version:
        """Publish the ``vocabulary`` and ``centres`` tables to ``path``."""
        term_idf_pairs = zip(self.vocabulary.terms.to_pylist(), self.vocabulary.idf)
        with publish(spark, path, mode) as output:
            output.write_all(
                vocabulary=small_table(spark, term_idf_pairs, _VOCABULARY_SCHEMA),
                centres=small_table(
                    spark, zip(self.names, self.centres), _CENTRES_SCHEMA
                ),
            )
        return output

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load the latest published model from ``path``."""
        version = VersionedStore(spark, path).latest()
        vocabulary = Vocabulary.from_table(
            version.read("vocabulary", _VOCABULARY_SCHEMA)
        )
        centres = version.read("centres", _CENTRES_SCHEMA).toArrow().sort_by("cluster")
        return cls(
            vocabulary,
            centres["cluster"].to_pylist(),
            rows_from_arrow(centres["centre"], vocabulary.width).to_dense(),
        )
