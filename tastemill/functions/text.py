"""Row-level expressions for tokenisation, term weighting and text similarity that need no shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tastemill.functions.evaluation import let

# A term is a maximal run of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Smoothed IDF of a term that appears in one of two documents; a term in both has an IDF of 1.
UNSHARED_TERM_IDF = 1 + math.log(1.5)


def terms(text: Column) -> Column:
    """Tokenise text into lowercase terms, preserving order. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)


def tally(term_list: Column) -> Column:
    """Return each distinct ``term`` and its count ``n`` by run-length encoding the sorted array."""

    def run_length_encode(tokens: Column) -> Column:
        def count_runs(run_ends: Column) -> Column:
            def build_entry(run_end: Column, run_idx: Column) -> Column:
                run_length = run_end - coalesce(get(run_ends, run_idx - 1), lit(-1))
                return struct(
                    tokens[run_end].alias("term"), run_length.cast("bigint").alias("n")
                )

            return transform(run_ends, build_entry)

        indices = transform(tokens, lambda _, i: i)
        return let(
            F.filter(indices, lambda i: ~tokens[i].eqNullSafe(get(tokens, i + 1))),
            count_runs,
        )

    return let(sort_array(term_list), run_length_encode)


def smooth_idf(doc_freq: Column, n_documents: Column | int) -> Column:
    """Compute inverse document frequency, smoothed as if one extra document contained every term."""
    return log((n_documents + 1) / (doc_freq + 1)) + 1


def pairwise_tfidf_cosine(text_a: Column, text_b: Column) -> Column:
    """Compute the TF-IDF cosine similarity of two texts, treating them as a two-document corpus.

    Returns 0 if only one text has terms, and null if neither has terms or either text is null.
    """

    def tfidf_weight(tf: Column, other_tf: Column) -> Column:
        return coalesce(tf, lit(0)) * when(
            other_tf.isNull(), UNSHARED_TERM_IDF
        ).otherwise(1.0)

    def pack_sums(ab: Column, aa: Column, bb: Column) -> Column:
        return struct(ab.alias("ab"), aa.alias("aa"), bb.alias("bb"))

    def accumulate(acc: Column, weights: Column) -> Column:
        a, b = weights[0], weights[1]
        return pack_sums(acc["ab"] + a * b, acc["aa"] + a * a, acc["bb"] + b * b)

    def compute_cosine(sums: Column) -> Column:
        cosine = least(sums["ab"] / sqrt(sums["aa"] * sums["bb"]), lit(1.0))
        return when(sums["ab"] > 0, cosine).when(sums["aa"] + sums["bb"] > 0, 0.0)

    term_counts = (map_from_entries(tally(terms(text))) for text in (text_a, text_b))
    term_weights = map_zip_with(
        *term_counts, lambda _, a, b: array(tfidf_weight(a, b), tfidf_weight(b, a))
    )
    zero = lit(0.0)
    similarity = aggregate(
        map_values(term_weights),
        pack_sums(zero, zero, zero),
        accumulate,
        compute_cosine,
    )
    return when(text_a.isNotNull() & text_b.isNotNull(), similarity)
