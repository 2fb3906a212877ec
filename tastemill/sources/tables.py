"""Schemas and readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.filesystem import required_input

SCHEMAS = {
    "triplets": "user_id string, song_id string, plays int, delivery int",
    "triplet_lines": "line_id bigint, file_name string, line string",
    "encoded_lines": "line_id bigint, line string",
    "mapping_lines": "line_id bigint, line string",
    "track_lines": "line_id bigint, line string",
    "user_factors": "user_idx bigint, features array<double>",
    "song_factors": "song_idx bigint, features array<double>",
    "profile_plays": "user_idx bigint, song_idx bigint, plays int",
    "story_pages": "page_id bigint, feed_id bigint, crawl_id bigint, fetched_at timestamp_ntz, body string",
    "posts": "post_id bigint, category string, corpus_set string, body string",
    "sentence_pairs": "pair_id bigint, sentence_a string, sentence_b string",
    "stop_words": "word string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

FACTOR_RANK = 10
EMBEDDING_DIM = 64


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema declared for ``table_name``."""
    with required_input(path):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Load a table from ``<folder>/<table_name>.parquet``."""
    return read_table(spark, f"{folder}/{table_name}.parquet", table_name)


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a report. Reading it launches no Spark tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
