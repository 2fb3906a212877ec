"""Quality filters for documents and their source hosts.

Each document's metrics are checked against a few rules, and failures are aggregated by host. A host's
failure rate is shrunk towards a beta prior estimated from all hosts, so that two failing pages count as
weaker evidence than two thousand. Each host's accept/reject decision is then joined back to its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tastemill.functions.evaluation import let, once
from tastemill.llm.expressions import (
    WORD,
    interval_union_length,
    index_range,
    matches,
    text_or_empty,
)
from tastemill.llm.spans import stretch
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import stage

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Keep the prior at least as strong as a uniform prior, and finite when all hosts have similar rates.
_MIN_PRIOR_WEIGHT = 2.0
_MAX_PRIOR_WEIGHT = 1e6


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document quality thresholds, and the failure rate above which a host is rejected."""

    least_words: int = 10
    repeated_word_percent: int = 20
    symbol_percent: int = 10
    repeated_line_percent: int = 50
    host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the output of :func:`compute_metrics`."""
        return {
            "short": col("n_words") < self.least_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.repeated_word_percent * col("n_words"),
            "symbols": 100 * col("n_symbols") > self.symbol_percent * col("word_chars"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.repeated_line_percent * col("n_lines"),
        }


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Return :func:`compute_metrics` output plus ``failed_rules``, ``host_failure_rate``, ``host_accepted`` and ``kept``.

    A row is kept if it passes every rule and its host is accepted. Each row counts separately, including
    duplicates and rows with a null id. A null text has no words and fails the ``short`` rule. Rows with a
    null ``source_col`` share one host. Empty input returns no rows.
    """
    failed_rules = array_compact(
        array(
            *(
                when(is_failed, rule)
                for rule, is_failed in thresholds.failures().items()
            )
        )
    )
    doc_metrics = stage(compute_metrics(docs, source_col)).withColumn(
        "failed_rules", failed_rules
    )
    hosts = JoinSide.of(
        evaluate_hosts(doc_metrics, thresholds).select(
            "host", "host_failure_rate", "host_accepted"
        )
    )
    is_kept = col("host_accepted") & (F.size("failed_rules") == 0)
    return hosts.onto(doc_metrics, "host", skewed=True).withColumn("kept", is_kept)


def compute_metrics(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Return ``doc_id``, the ``host`` extracted from ``source_col``, and the counts used by the quality rules.

    Only lines that contain a word are counted. ``n_dup_lines`` counts lines that duplicate an earlier one, and
    ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once in the text.
    """
    text = text_or_empty()
    words = col("words")
    lines = col("lines")
    tokenised = docs.select(
        "doc_id",
        "text",
        extract_host(col(source_col)).alias("host"),
        once(matches(text)).alias("words"),
        once(F.filter(split(text, "\n"), lambda line: line.rlike(WORD))).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return tokenised.select(
        "doc_id",
        "host",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def extract_host(source: Column) -> Column:
    """Extract a URL's lowercased host without ``www.``. Non-URLs are returned unchanged; null becomes an empty string."""
    domain = regexp_replace(lower(try_parse_url(source, lit("HOST"))), r"^www\.", "")
    return coalesce(domain, source, lit(""))


def evaluate_hosts(
    doc_metrics: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into per-rule failure counts, a smoothed failure rate and an accepted flag."""
    failures_by_rule = (
        count_if(array_contains("failed_rules", rule)).alias(f"n_{rule}")
        for rule in thresholds.failures()
    )
    n_failed = count_if(F.size("failed_rules") > 0).alias("n_failed")
    hosts = stage(
        doc_metrics.groupBy("host").agg(
            F.count("*").alias("n_docs"), n_failed, *failures_by_rule
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    failure_rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_accepted": failure_rate <= thresholds.host_failure_rate,
        }
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates using the method of moments.

    The variance of the observed rates in excess of sampling variance gives the within-host
    correlation, which for a beta-binomial is ``1 / (alpha + beta + 1)``.
    """
    size = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    sums = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    )
    n_hosts, n_docs, n_failed, squared_sizes, weighted_squares = sums.first()
    mean = n_failed / n_docs if n_hosts else 0.0
    weight = _MIN_PRIOR_WEIGHT
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_square = (weighted_squares - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / (
            n_docs - squared_sizes / n_docs - (n_hosts - 1)
        )
        weight = max(1 / max(correlation, 1 / _MAX_PRIOR_WEIGHT) - 1, _MIN_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def _count_repeated_words(words: Column) -> Column:
    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeated_spans(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda e: stretch(e["start"], e["start"] + REPEAT_WINDOW),
        )

    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    # Most texts have no repeated n-grams. Checking hashes first avoids building and sorting the n-gram strings.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = let(
        hashes, lambda values: F.size(array_distinct(values)) == F.size(values)
    )
    return when(all_distinct, 0).otherwise(
        interval_union_length(let(sort_array(ngrams), find_repeated_spans))
    )
