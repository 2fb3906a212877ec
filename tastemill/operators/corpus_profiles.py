"""Label indexing, random ordering and summary statistics for a labelled corpus of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
)

from tastemill.functions.hashing import draw
from tastemill.operators.features import Corpus, Vocabulary, select_vocabulary_terms
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import with_position
from tastemill.sources.scratch import checkpoint_with_metrics


def with_label_index(posts: DataFrame) -> DataFrame:
    """Add ``label``: the index of the post's category among the sorted distinct categories, or null if it has none."""
    labels = with_position(
        posts.select("category").dropna().distinct(), ["category"], "label"
    )
    return lookup(
        posts, "left", category=labels.withColumn("label", col("label").cast("int"))
    )


def with_random_position(posts: DataFrame, seed: int) -> DataFrame:
    """Add ``position``: the post's index in a pseudorandom order determined only by the post ids and the seed."""
    return with_position(posts, [draw("post_id", seed), "post_id"], "position")


def corpus_shape(corpus: Corpus) -> DataFrame:
    """Return one row with post, category and term counts, plus the document-term matrix's width and sparsity counts."""
    term_stats, metrics = checkpoint_with_metrics(
        corpus.term_statistics(), n_terms=count("*")
    )
    vocabulary = Vocabulary.from_table(
        select_vocabulary_terms(term_stats, corpus.n_documents)
    )
    posts = corpus.vectors(vocabulary).select(
        "category", size("vector.indices").alias("entries")
    )
    return posts.agg(
        count("*").alias("n_posts"),
        count_distinct("category").alias("n_categories"),
        lit(metrics["n_terms"]).cast("bigint").alias("n_terms"),
        lit(vocabulary.width).cast("bigint").alias("n_features"),
        coalesce(F.sum("entries"), lit(0)).alias("n_nonzero"),
        count_if(col("entries") == 0).alias("n_empty_posts"),
    )
