"""Command-line interface with one subcommand per job.

Each command prints its output directory or the first rows of its result, and logs metrics to
stderr. The exit code is 1 if the job raises a ``JobError`` and 2 if the arguments
are invalid.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.cli import plays, recommender, streams, texts
from tastemill.cli.commands import SAVE_MODE_ARG, argument, command, collect_commands
from tastemill.errors import JobError
from tastemill.queries.catalogue import QUERIES
from tastemill.session import build_session
from tastemill.sources.store import VersionedStore, Version, publish

log = logging.getLogger("tastemill")

MAX_DISPLAY_ROWS = 40


@command(
    argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    ),
    argument("tables", help="a folder with one <table>.parquet per table"),
    argument("--output", help="publish the whole result here as the table 'result'"),
    SAVE_MODE_ARG,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame | Version:
    """Run a predefined query on a directory of tables."""
    if not args.output:
        return QUERIES[args.name](spark, args.tables)
    with publish(spark, args.output, args.mode) as output:
        output.write("result", QUERIES[args.name](spark, args.tables))
    return output


@command(argument("path", help="where a job published its output"))
def current(spark: SparkSession, args: Namespace) -> Version:
    """Print the directory of an output's current version."""
    return VersionedStore(spark, args.path).latest()


def build_parser() -> ArgumentParser:
    """Build the parser for all commands. Abbreviated and unknown options are rejected."""
    parser = ArgumentParser(
        "tastemill",
        description="Recommend songs and cluster texts.",
        allow_abbrev=False,
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="command", required=True
    )
    for cmd in (*collect_commands(plays, recommender, texts, streams), query, current):
        subparser = subparsers.add_parser(
            cmd.name, help=cmd.summary, description=cmd.summary, allow_abbrev=False
        )
        for flags, options in cmd.arguments:
            subparser.add_argument(*flags, **options)
        subparser.add_argument(
            "--verbose", action="store_true", help="also log the progress of every pass"
        )
        subparser.set_defaults(run=cmd.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.DEBUG if args.verbose else logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, Version):
        print(result.folder)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
