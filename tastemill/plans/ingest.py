"""Ingest raw text files into typed tables. Each job writes its rejected lines to a ``quarantine`` table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.plays import count_lines_by_threshold
from tastemill.operators.ratings import ratings_from_plays
from tastemill.operators.titles import mapping_pairs
from tastemill.sources.records import (
    accepted,
    validate_encoded_lines,
    validate_mapping_lines,
    validate_track_lines,
    validate_triplet_lines,
    nullify_raw_if_valid,
    get_rejected_lines,
)
from tastemill.sources.scratch import staged
from tastemill.sources.store import Version, publish
from tastemill.sources.text_files import TextSource, read_lines


def count_plays(
    spark: SparkSession, source: TextSource, separator: str | None = "\t"
) -> DataFrame:
    """Return a single row with counts of the valid, high-play-count and rejected lines in play-count files."""
    return count_lines_by_threshold(
        validate_triplet_lines(read_lines(spark, source), separator)
    )


def ingest_triplets(lines: DataFrame, output_path: str, mode: str = "error") -> Version:
    """Publish ``triplets`` from play-count lines in either format, inferring the format from ``file_name``."""
    validated = validate_triplet_lines(lines)
    return _publish_with_quarantine(
        validated,
        output_path,
        mode,
        "triplets",
        lambda df: df.drop("file_name", "line"),
    )


def ingest_tracks(lines: DataFrame, output_path: str, mode: str = "error") -> Version:
    """Publish ``tracks`` from the lines of the track catalogue."""
    return _publish_with_quarantine(
        validate_track_lines(lines),
        output_path,
        mode,
        "tracks",
        lambda df: df.drop(*lines.columns),
    )


def ingest_ratings(lines: DataFrame, output_path: str, mode: str = "error") -> Version:
    """Publish ``ratings`` from encoded triplets in tuple text format."""
    return _publish_with_quarantine(
        validate_encoded_lines(lines), output_path, mode, "ratings", ratings_from_plays
    )


def ingest_mapping(lines: DataFrame, output_path: str, mode: str = "error") -> Version:
    """Publish ``mapping`` from the song dictionary in tuple text format."""
    return _publish_with_quarantine(
        validate_mapping_lines(lines), output_path, mode, "mapping", mapping_pairs
    )


def _publish_with_quarantine(
    validated: DataFrame,
    path: str,
    mode: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Version:
    """Parse the lines once, write the transformed valid rows to ``table_name`` and quarantine the rejected ones."""
    with publish(validated.sparkSession, path, mode) as output, staged(
        nullify_raw_if_valid(validated, "line")
    ) as staged_rows:
        output.write_all(
            **{table_name: transform(accepted(staged_rows))},
            quarantine=get_rejected_lines(staged_rows),
        )
    return output
