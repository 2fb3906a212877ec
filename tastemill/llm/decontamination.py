"""Detect documents that contain benchmark passages, using phrase search over a positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from tastemill.functions.evaluation import once
from tastemill.llm.corpus import deduplicate_by_id, exclude_ids
from tastemill.llm.expressions import interval_union_length, index_range, text_or_empty
from tastemill.llm.phrase_index import PhraseIndex, extract_terms
from tastemill.llm.spans import stretch
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import release, stage


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    An n-gram is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    is contaminated if exact n-gram matches cover at least ``percent`` percent of its words, and at least one word.
    Near matches, with words displaced by up to ``slop`` positions, are reported but not counted.
    """

    window: int = 13
    percent: int = 5
    slop: int = 2


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Build a temporary index of ``docs`` and return the contamination :func:`report` for ``benchmark``."""
    index = PhraseIndex.build(docs)
    report_df = stage(report(index, benchmark, config))
    release(index.postings)
    return report_df


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(slop=0),
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. :func:`deduplicate_by_id` handles null and duplicate ids."""
    index = PhraseIndex.build(docs)
    clean_docs = exclude_ids(
        deduplicate_by_id(docs), report(index, benchmark, config).filter("contaminated")
    )
    release(index.postings)
    return clean_docs


def report(
    index: PhraseIndex,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``hits``, ``items``, ``near_items`` and ``contaminated`` per indexed document.

    ``hits`` holds the word ranges of exact matches and ``items`` their sorted item ids; ``near_items``
    lists items with only near matches. Documents and items whose text is null or has no words match
    nothing. Duplicate items count once; an item with a null id contributes hits but is not listed.
    An empty benchmark leaves every document clean, and an empty index produces no rows.
    """
    ngrams = JoinSide.of(_benchmark_ngrams(benchmark, config.window))
    matches = index.search(
        ngrams.rows.select("phrase_id", "terms").distinct(), config.slop
    )
    phrase_items = ngrams.part(lambda df: df.select("phrase_id", "item_id").distinct())

    is_exact = col("displacement") == 0
    start = col("start")
    collect_exprs = {
        "hits": when(is_exact, stretch(start, start + col("length"))),
        "items": when(is_exact, col("item_id")),
        "near_items": col("item_id"),
    }
    by_document = phrase_items.onto(matches, "phrase_id", skewed=True).groupBy("doc_id")
    match_sets = by_document.agg(
        *(
            sort_array(collect_set(expr)).alias(name)
            for name, expr in collect_exprs.items()
        )
    )
    joined = index.lengths().join(match_sets, "doc_id", "left")
    doc_stats = joined.withColumns(
        {name: coalesce(name, array()) for name in collect_exprs}
    ).select(
        "doc_id",
        col("n_words").cast("bigint"),
        interval_union_length(col("hits")).cast("bigint").alias("n_hit"),
        "hits",
        "items",
        array_except("near_items", "items").alias("near_items"),
    )
    n_hit = col("n_hit")
    return doc_stats.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= config.percent * col("n_words"))
    )


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(
        "item_id", once(extract_terms(text_or_empty())).alias("words")
    ).filter(size("words") > 0)
    starts = explode(index_range(greatest(size("words") - width + 1, lit(1))))
    ngrams = items.withColumn("start", starts).withColumn(
        "terms", F.slice("words", col("start") + 1, width)
    )
    return ngrams.select("item_id", "terms", xxhash64("terms").alias("phrase_id"))
