"""Readers and writers for story ingestion: landed search pages (input) and story CSV files (output)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnull, trim, when

from tastemill.functions.evaluation import once
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.text_files import read_lines

CSV_SCHEMA = "title string, url string, points bigint, num_comments bigint, author string, created_at string, objectID string"

# Standard CSV: quotes are escaped by doubling, and whitespace and backslashes are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from JSON Lines files. Each line holds request metadata and the raw response in ``body``."""
    return parse_page_lines(read_lines(spark, path))


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse page records, skipping blank lines. Malformed lines are kept in ``body`` with a null ``page_id``."""
    parsed = once(from_json("line", SCHEMAS["story_pages"])).alias("page")
    pages = (
        lines.filter(trim("line") != "").select("line", parsed).select("page.*", "line")
    )
    return pages.withColumn(
        "body", when(isnull("page_id"), col("line")).otherwise(col("body"))
    ).drop("line")


def write_pages(pages: DataFrame, path: str, append: bool = False) -> None:
    """Write pages in the format expected by :func:`read_pages`, with microsecond-precision fetch timestamps."""
    writer = pages.write.mode("append" if append else "error")
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def write_stories_csv(stories: DataFrame, path: str) -> None:
    """Write cleaned stories as CSV files, each with a header."""
    export_df = stories.select(
        "title", "url", "points", "num_comments", "author", "created_at", "object_id"
    )
    export_df.withColumnRenamed("object_id", "objectID").write.options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_stories_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_stories_csv`. Empty strings and nulls look alike in CSV; both read as null."""
    stories = (
        spark.read.schema(CSV_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return stories.withColumnRenamed("objectID", "object_id")
