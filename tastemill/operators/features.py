"""Vectorise text into sparse L2-normalised vectors, using a fitted vocabulary or feature hashing.

Only fitting shuffles, and only term counts that are pre-aggregated per task. Vectorisation is a narrow
transformation, so it also works on streaming DataFrames. It runs on Arrow batches because
built-in functions would require a join and a shuffle of every term occurrence.

MLlib's stages would give different results: its IDF does not add 1, its hashing is unsigned, and
its vocabulary breaks ties nondeterministically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    inline,
    posexplode,
)

from tastemill.errors import ModelTooLargeError
from tastemill.functions.text import smooth_idf, tally, terms
from tastemill.kernels.rows import SparseRows
from tastemill.kernels.terms import hashed_counts, vocabulary_counts
from tastemill.operators.joins import MOST_BROADCAST_BYTES
from tastemill.operators.ordering import top_ranked
from tastemill.operators.reductions import MODEL_BYTES, sum_over_tasks
from tastemill.sources.scratch import checkpoint

N_FEATURES = 10_000
MIN_DF = 2
MAX_DF_SHARE = 0.5

# Vocabularies, IDF tables and stop word lists are shipped with every task, so their size is capped.
MOST_FEATURES = 1 << 20
MOST_STOP_WORDS = 100_000


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect a single-column table of stop words into a sorted, deduplicated list."""
    words = stop_words.dropna().limit(MOST_STOP_WORDS + 1).collect()
    if len(words) > MOST_STOP_WORDS:
        raise ModelTooLargeError(
            f"a stop list may have {MOST_STOP_WORDS} words at most"
        )
    return sorted({word for (word,) in words})


@dataclass(frozen=True)
class Corpus:
    """Batch or streaming ``documents`` with a ``terms`` column, and the ``stop_words`` to exclude."""

    documents: DataFrame
    stop_words: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, documents: DataFrame, text: str, stop_words: Sequence[str] = ()
    ) -> Corpus:
        """Tokenise the column ``text``; the other columns are kept."""
        return cls(
            documents.withColumn("terms", terms(col(text))).drop(text),
            tuple(stop_words),
        )

    def stored(self) -> Corpus:
        """Return a checkpointed copy. Tokens take more space than raw text, so this only pays off over many passes."""
        return replace(self, documents=checkpoint(self.documents))

    @cached_property
    def n_documents(self) -> int:
        """The number of documents, including those with no terms."""
        return self.documents.count()

    def term_counts(self) -> DataFrame:
        """Return one row per document and distinct ``term``, with its term frequency ``n``."""
        counts = self.documents.select("*", inline(tally(col("terms")))).drop("terms")
        return counts.filter(~col("term").isin(list(self.stop_words)))

    def term_statistics(self) -> DataFrame:
        """Return the document frequency ``df`` and total ``occurrences`` of each ``term``."""
        # Emit both the full and the deduplicated term list per document, so one aggregation yields both counts.
        term_lists = posexplode(array("terms", array_distinct("terms"))).alias(
            "is_distinct", "listed"
        )
        return (
            self.documents.select(term_lists)
            .select("is_distinct", explode("listed").alias("term"))
            .filter(~col("term").isin(list(self.stop_words)))
            .groupBy("term")
            .agg(
                F.sum("is_distinct").alias("df"),
                F.sum(1 - col("is_distinct")).alias("occurrences"),
            )
        )

    def vectors(self, features: Features) -> DataFrame:
        """Replace ``terms`` with a sparse L2-normalised ``vector``, which is empty for documents with no features."""

        @arrow_udf("struct<indices array<int>, values array<double>>")
        def vectorise(documents: pa.Array) -> pa.Array:
            weights = features.counts(documents)
            if features.idf is not None:
                weights = weights.with_values(
                    np.abs(weights.values) * features.idf.take(weights.indices)
                )
            return weights.unit().to_arrow()

        return self.documents.withColumn("vector", vectorise("terms")).drop("terms")


def select_vocabulary_terms(
    term_stats: DataFrame,
    n_documents: int,
    n_features: int = N_FEATURES,
    min_df: int = MIN_DF,
    max_df_ratio: float = MAX_DF_SHARE,
) -> DataFrame:
    """Select the most frequent terms within the document frequency bounds, adding ``feature_idx`` and ``idf``."""
    _validate_feature_count(n_features)
    eligible = term_stats.filter(col("df").between(min_df, max_df_ratio * n_documents))
    top_terms = top_ranked(
        eligible.orderBy(desc("occurrences"), "term").limit(n_features),
        ["term"],
        n_features,
    )
    idf = smooth_idf(col("df"), n_documents)
    return top_terms.select(
        "term",
        (col("rank") - 1).alias("feature_idx"),
        "df",
        "occurrences",
        idf.alias("idf"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary-based features: ``terms`` in code point order, with optional ``idf`` weights."""

    terms: pa.Array
    idf: np.ndarray | None

    @classmethod
    def fit(cls, corpus: Corpus, n_features: int = N_FEATURES) -> Vocabulary:
        """Fit a vocabulary of at most ``n_features`` terms on the corpus."""
        return cls.from_table(
            select_vocabulary_terms(
                corpus.term_statistics(), corpus.n_documents, n_features
            )
        )

    @classmethod
    def from_table(cls, selected_terms: DataFrame) -> Vocabulary:
        """Build a vocabulary from the ``term`` and ``idf`` columns returned by :func:`select_vocabulary_terms`."""
        sorted_terms = selected_terms.select("term", "idf").toArrow().sort_by("term")
        if sorted_terms.nbytes > MODEL_BYTES:
            raise ModelTooLargeError(
                f"the vocabulary needs more than {MODEL_BYTES >> 20} MB in every task"
            )
        return cls(
            sorted_terms["term"].combine_chunks(), sorted_terms["idf"].to_numpy()
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.terms)

    def without_idf(self) -> Vocabulary:
        """Return a copy that weights terms by term frequency only."""
        return replace(self, idf=None)

    def with_terms(self, rows: DataFrame) -> DataFrame:
        """Add the ``term`` of each row's feature ``index``. The terms are broadcast if they are small enough."""
        table = pa.table(
            {"index": np.arange(self.width, dtype=np.int32), "term": self.terms}
        )
        terms_df = rows.sparkSession.createDataFrame(table)
        return rows.join(
            broadcast(terms_df) if table.nbytes <= MOST_BROADCAST_BYTES else terms_df,
            "index",
        )

    def counts(self, documents: pa.ListArray) -> SparseRows:
        """Return the sparse document-term count matrix for a batch of documents."""
        return vocabulary_counts(documents, self.terms)


@dataclass(frozen=True)
class HashBuckets:
    """Feature hashing into ``width`` buckets, which requires no vocabulary.

    Terms other than ``stop_words`` are added to their bucket with a hash-derived sign, so collisions
    cancel out on average. If ``idf`` is set, it weights the absolute values of the bucket sums.
    """

    stop_words: tuple[str, ...] = ()
    width: int = N_FEATURES
    idf: np.ndarray | None = None

    def __post_init__(self) -> None:
        _validate_feature_count(self.width)

    @classmethod
    def fit(cls, corpus: Corpus, width: int = N_FEATURES) -> HashBuckets:
        """Fit per-bucket IDF weights on the corpus."""
        buckets = cls(corpus.stop_words, width)

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch], _: None
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                yield np.append(
                    buckets.counts(batch["terms"]).column_sizes(), len(batch)
                )

        *doc_freqs, n_documents = sum_over_tasks(
            corpus.documents.select("terms"), count_doc_freqs, (width + 1,)
        )
        return replace(
            buckets, idf=np.log((n_documents + 1) / (np.array(doc_freqs) + 1)) + 1
        )

    def counts(self, documents: pa.ListArray) -> SparseRows:
        """Return the sparse matrix of signed bucket counts for a batch of documents."""
        return hashed_counts(documents, self.width, self.stop_words)


Features = Vocabulary | HashBuckets


def fit_features(
    corpus: Corpus, hashing: bool, idf: bool, n_features: int = N_FEATURES
) -> Features:
    """Fit vocabulary-based or hashed features, with or without IDF weighting."""
    if hashing:
        return (
            HashBuckets.fit(corpus, n_features)
            if idf
            else HashBuckets(corpus.stop_words, n_features)
        )
    vocabulary = Vocabulary.fit(corpus, n_features)
    return vocabulary if idf else vocabulary.without_idf()


def _validate_feature_count(n_features: int) -> None:
    if not 1 <= n_features <= MOST_FEATURES:
        raise ValueError(
            f"the number of features must be between 1 and {MOST_FEATURES}"
        )
