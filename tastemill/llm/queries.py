"""Predefined queries that run each corpus operator with production parameters on a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from tastemill.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
)
from tastemill.llm.corpus import in_fold, load
from tastemill.llm.html_text import BlockClassifier
from tastemill.llm.labelled_pages import labelled_pages
from tastemill.llm.language_id import LanguageIdentifier
from tastemill.llm.language_model import LanguageModel
from tastemill.llm.spans import Rule, listed, filter_by_kind
from tastemill.llm.toxicity import ToxicityModel

TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, epochs=2)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and labels in ``sf_dir``, holding out one fifth of the ids."""
    return ToxicityModel.fit(
        load(spark, sf_dir, "documents"),
        load(spark, sf_dir, "labels").filter(~in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scores = toxicity_model(spark, sf_dir).score(load(spark, sf_dir, "documents"))
    matched = array_join("matched", ",").alias("matched")
    return scores.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted", matched
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    usage = mixing.plan_mix(load(spark, sf_dir, "documents"), TRAINING_MIX).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of PII, and of terms that reveal PII, in each document."""
    detections = personal_data.detect_pii(load(spark, sf_dir, "documents"))
    return detections.select("doc_id", *_span_summary_columns(personal_data.RULES))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    return BlockClassifier.fit(labelled_pages(spark)).extract(
        load(spark, sf_dir, "pages")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and summarise the matching items."""
    contamination = decontamination.detect_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    sorted_items = sort_array(col("items").cast("array<string>"))
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_items, ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a Pitman-Yor model fit on 6/7 of the corpus, and a baseline."""
    docs = load(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        *(col("add_one_score").alias("base_score"), "score", "perplexity"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of credentials detected in each document."""
    detections = secret_scan.scan(load(spark, sf_dir, "documents"))
    return detections.select(
        "doc_id", *_span_summary_columns(secret_scan.GENERIC_RULES)
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the corpus."""
    docs = load(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 85% similarity on three-word shingles."""
    similarity_config = near_duplicates.SimilarityConfig(words=3, percent=85)
    return near_duplicates.find_duplicate_clusters(
        load(spark, sf_dir, "documents"), similarity_config
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether its host is accepted, and whether the document is kept."""
    return quality.evaluate_quality(load(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit(["short", "repetitive"])).alias(
            "base_failed"
        ),
        *("kept", "host", "host_failure_rate", "host_accepted"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _span_summary_columns(base_rules: Sequence[Rule]) -> list[Column]:
    """Build columns for the span count per base rule, a checksum of those spans, and the list of all spans."""
    spans = col("spans")
    kinds = [rule.kind for rule in base_rules]
    counts = (
        size(filter_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    )
    return [
        *counts,
        sha2(listed(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
