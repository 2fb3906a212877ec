"""Readers and writers for folders of UTF-8 text files with one record per line."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from tastemill.sources.filesystem import required_input


class TextFiles(NamedTuple):
    """A path with an explicit line separator. Reading from a plain path instead accepts LF, CRLF and CR."""

    path: str
    line_end: str = "\n"


TextSource = str | TextFiles


def read_lines(spark: SparkSession, source: TextSource) -> DataFrame:
    """Read a file, folder or glob into ``file_name`` and ``line`` columns, one row per line."""
    path, line_separator = source if isinstance(source, TextFiles) else (source, None)
    with required_input(path):
        lines = spark.read.schema("line string").text(path, lineSep=line_separator)
    return lines.select("_metadata.file_name", "line")


def write_lines(
    lines: DataFrame,
    target: TextSource,
    single_file: bool = False,
    append: bool = False,
) -> None:
    """Write the ``line`` column as text; nulls become empty lines.

    ``single_file`` repartitions the result to one partition, for small outputs whose consumer
    cannot read a folder.
    """
    path, line_separator = (
        target if isinstance(target, TextFiles) else TextFiles(target)
    )
    lines = lines.select("line").repartition(1) if single_file else lines.select("line")
    lines.write.mode("append" if append else "error").text(path, lineSep=line_separator)


def write_ordered_lines(
    lines: DataFrame,
    path: str,
    group_key: str,
    *sort_keys: str,
    single_file: bool = False,
) -> None:
    """Write the ``line`` column so that the files, in name order, are sorted by ``group_key``, then ``sort_keys``.

    Rows with the same ``group_key`` value are always written to the same file.
    """
    partitioned_df = (
        lines.repartition(1) if single_file else lines.repartitionByRange(group_key)
    )
    partitioned_df.sortWithinPartitions(group_key, *sort_keys).select(
        "line"
    ).write.option("maxRecordsPerFile", 0).text(path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` written by :func:`write_ordered_lines`, with a ``place`` sort key for the original order."""
    sort_key = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    with required_input(path):
        return (
            spark.read.schema("line string")
            .text(path, lineSep="\n")
            .select(sort_key.alias("place"), "line")
        )
