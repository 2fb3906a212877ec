"""Commands that validate, index and store play counts."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tastemill.cli.commands import (
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    TRIPLETS_ARG,
    argument,
    command,
)
from tastemill.plans import deliveries
from tastemill.plans.encode import (
    encode_play_files,
    export_tuple_text,
    index_play_lines,
)
from tastemill.plans.ingest import count_plays, ingest_triplets
from tastemill.sources.store import Version
from tastemill.sources.tables import read_table
from tastemill.sources.text_files import read_lines

SEPARATORS = {"tab": "\t", "comma": ",", "by-name": None}

_INPUT = argument("input", help="text files of user id, song id and count")
_SEPARATOR = argument(
    "--separator",
    choices=SEPARATORS,
    default="by-name",
    help="default: commas in *.csv, else tabs",
)
_STORED_TABLE = argument(
    "table", help="the stored table, which is started if it does not exist"
)


@command(_INPUT, _SEPARATOR)
def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count valid, frequently played and rejected records in play-count files."""
    return count_plays(spark, args.input, SEPARATORS[args.separator])


@command(_INPUT, OUTPUT_ARG, SAVE_MODE_ARG)
def validate(spark: SparkSession, args: Namespace) -> Version:
    """Parse play-count files into typed triplets and quarantine invalid lines."""
    return ingest_triplets(read_lines(spark, args.input), args.output, args.mode)


@command(_INPUT, _SEPARATOR, OUTPUT_ARG, SAVE_MODE_ARG)
def encode(spark: SparkSession, args: Namespace) -> Version:
    """Encode play-count files as indexed triplets with user and song dictionaries."""
    return encode_play_files(
        spark, args.input, args.output, args.mode, SEPARATORS[args.separator]
    )


@command(_INPUT, _SEPARATOR, OUTPUT_ARG, SAVE_MODE_ARG)
def index_lines(spark: SparkSession, args: Namespace) -> Version:
    """Write each play-count line once keyed by user index and once keyed by song index."""
    return index_play_lines(
        spark, args.input, args.output, args.mode, SEPARATORS[args.separator]
    )


@command(
    TRIPLETS_ARG,
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    argument("--single-file", action="store_true", help="one file per output"),
)
def export_text(spark: SparkSession, args: Namespace) -> Version:
    """Export indexed triplets and the song dictionary in the tuple-text format read by train and recommend."""
    return export_tuple_text(
        read_table(spark, args.triplets, "triplets"),
        args.output,
        args.mode,
        args.single_file,
    )


@command(TRIPLETS_ARG, _STORED_TABLE)
def extend_dictionaries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign the next available indexes to the users and songs in new deliveries."""
    return deliveries.extend_dictionaries(
        read_table(spark, args.triplets, "triplets"), args.table
    )


@command(TRIPLETS_ARG, _STORED_TABLE)
def merge_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new deliveries into the play totals per user and song."""
    return deliveries.merge_play_totals(
        read_table(spark, args.triplets, "triplets"), args.table
    )
