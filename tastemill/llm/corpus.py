"""Corpus table schemas and helpers for loading, filtering, deduplicating and updating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, struct, when

from tastemill.operators.joins import JoinSide
from tastemill.operators.partitioning import compact_partitions, repartition_small_input
from tastemill.sources.filesystem import required_input

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``input_dir``, repartitioning small inputs across the available cores."""
    path = f"{input_dir}/{table_name}.parquet"
    with required_input(path):
        return repartition_small_input(
            spark.read.schema(SCHEMAS[table_name]).parquet(path)
        )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row whose text sorts last.

    Only the ids are shuffled to detect duplicates; full rows are shuffled only for duplicated ids.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = JoinSide.of(
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count:
        return docs_with_id
    max_text_row = F.max(struct("text", row_struct()))["row"].alias("row")
    deduplicated = (
        duplicate_ids.onto(docs_with_id, "doc_id", "semi", skewed=True)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return deduplicated.unionByName(
        duplicate_ids.onto(docs_with_id, "doc_id", "anti", skewed=True)
    )


def exclude_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, preserving all columns."""
    excluded_ids = JoinSide.of(compact_partitions(excluded_docs.select("doc_id")))
    return excluded_ids.onto(
        docs.select("doc_id", row_struct()), "doc_id", "anti"
    ).select("row.*")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def row_struct_with_text(docs: DataFrame, text: Column) -> Column:
    """Replace ``text`` in the :func:`row_struct` of ``docs``, updating ``n_chars`` (if present) when it changes."""
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        when(text.eqNullSafe(col("row.text")), col("row")).otherwise(row).alias("row")
    )
