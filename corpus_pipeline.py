"""Build a training mix from a raw corpus: drop toxic, duplicate and contaminated documents, redact PII and mix sources.

Each stage takes a session, the previous stage's output, and the table directory that contains the
labels and the benchmark. All stages except the last preserve their input columns, including extra ones.
Null and empty texts pass the filters and add nothing to the mix. The first stage drops rows with a null
id, and the second deduplicates rows that share an id. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import decontamination, mixing, near_duplicates, personal_data
from tastemill.llm.corpus import load
from tastemill.llm.queries import TRAINING_MIX, toxicity_model
from tastemill.session import build_session
from tastemill.sources.scratch import release, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity grammar, weighted using the labelled documents in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap of five-word shingles)."""
    return near_duplicates.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and the terms that reveal it, keeping every document."""
    return personal_data.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix of full and partial documents, to be read in ``slot`` and ``offset`` order."""
    return mixing.plan_mix(docs, TRAINING_MIX).texts()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", sanitise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the mix, which must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
