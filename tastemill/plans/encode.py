"""Encode the user and song IDs in play counts as integer indexes for training the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.concurrency import run_concurrently
from tastemill.operators.dictionaries import build_dictionaries
from tastemill.operators.ratings import explode_by_side
from tastemill.sources.records import (
    accepted,
    validate_for_tuple_text,
    validate_triplet_lines,
    format_encoded_line,
    nullify_raw_if_valid,
    format_mapping_line,
    get_rejected_rows,
    get_rejected_lines,
    strip_whitespace,
)
from tastemill.sources.scratch import release, stage
from tastemill.sources.store import Version, publish
from tastemill.sources.text_files import TextSource, read_lines, write_lines


def encode_play_files(
    spark: SparkSession,
    source: TextSource,
    output_path: str,
    mode: str = "error",
    separator: str | None = "\t",
) -> Version:
    """Publish the ``users`` and ``songs`` dictionaries, the encoded ``triplets`` and a ``quarantine`` table."""
    with publish(spark, output_path, mode) as output:
        validated = validate_triplet_lines(read_lines(spark, source), separator)
        # Sort by user so the long IDs compress well in the staged table and in downstream shuffles.
        validated = stage(
            nullify_raw_if_valid(validated, "line").sortWithinPartitions("user_id")
        )
        triplets = accepted(validated).select("user_id", "song_id", "plays")
        dictionaries = build_dictionaries(triplets)
        encoded = dictionaries.encode(triplets).select(
            "user_idx", "user_id", "song_id", "plays", "song_idx"
        )
        output.write_all(
            **dictionaries._asdict(),
            triplets=encoded,
            quarantine=get_rejected_lines(validated),
        )
        release(validated)
    return output


def index_play_lines(
    spark: SparkSession,
    source: TextSource,
    output_path: str,
    mode: str = "error",
    separator: str | None = ",",
) -> Version:
    """Publish each valid line to ``lines`` twice, keyed by user index and by song index, plus a ``quarantine`` table."""
    with publish(spark, output_path, mode) as output:
        validated = stage(validate_triplet_lines(read_lines(spark, source), separator))
        lines = accepted(validated).select(
            "user_id", "song_id", strip_whitespace("line").alias("line")
        )
        indexed = explode_by_side(build_dictionaries(lines).encode(lines), "line")
        output.write_all(
            lines=indexed.select("side", "idx", "line"),
            quarantine=get_rejected_lines(validated),
        )
    return output


def export_tuple_text(
    triplets: DataFrame,
    output_path: str,
    mode: str = "error",
    single_file: bool = False,
) -> Version:
    """Publish ``triplets`` and ``mapping`` directories in the text format read by training and recommendation jobs.

    Rows that cannot be serialised as tuple text are written to the ``quarantine`` table.
    """
    spark = triplets.sparkSession
    with publish(spark, output_path, mode) as output:
        validated = validate_for_tuple_text(triplets)
        dictionaries = build_dictionaries(accepted(validated))
        encoded = dictionaries.encode(accepted(validated)).select(
            format_encoded_line().alias("line")
        )
        mapping = dictionaries.songs.select(format_mapping_line().alias("line"))
        run_concurrently(
            spark,
            lambda: write_lines(encoded, output.path("triplets"), single_file),
            lambda: write_lines(mapping, output.path("mapping"), single_file),
            lambda: output.write("quarantine", get_rejected_rows(validated)),
        )
    return output
