"""Helpers for declaring CLI commands, and shared argument definitions."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType
from typing import Any

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.features import collect_stop_words
from tastemill.sources.store import SAVE_MODES, Version
from tastemill.sources.tables import read_table

Argument = tuple[tuple[str, ...], dict[str, Any]]
Job = Callable[[SparkSession, Namespace], DataFrame | Version]


@dataclass(frozen=True)
class Command:
    """A job function and its command-line ``arguments``."""

    run: Job
    arguments: tuple[Argument, ...]

    @property
    def name(self) -> str:
        """The job function's name, with underscores replaced by hyphens."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The job function's docstring, used as help text."""
        return self.run.__doc__


def command(*arguments: Argument) -> Callable[[Job], Command]:
    """Return a decorator that turns a ``(spark, args)`` function into a command."""
    return lambda func: Command(func, arguments)


def collect_commands(*modules: ModuleType) -> list[Command]:
    """Return the commands in the given modules, in declaration order."""
    return [
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Command)
    ]


def argument(*flags: str, **options: Any) -> Argument:
    """Capture the flags and options to pass to ``ArgumentParser.add_argument``."""
    return flags, options


def number(
    numeric_type: type, min_value: float, max_value: float = float("inf")
) -> Callable[[str], Any]:
    """Return an argparse type converter for an ``int`` or ``float`` within inclusive bounds."""

    def bounded(text: str) -> Any:
        value = numeric_type(text)
        if not min_value <= value <= max_value:
            raise ArgumentTypeError(
                f"{text} is not between {min_value} and {max_value}"
            )
        return value

    return bounded


def stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    """Load stop words from the ``STOP_WORDS_ARG`` path, defaulting to MLlib's English list."""
    if args.stop_words:
        return collect_stop_words(read_table(spark, args.stop_words, "stop_words"))
    return StopWordsRemover.loadDefaultStopWords("english")


OUTPUT_ARG = argument("output", help="where to publish the result")
SAVE_MODE_ARG = argument(
    "--mode",
    choices=SAVE_MODES,
    default="error",
    help="what to do if the output exists",
)
STOP_WORDS_ARG = argument(
    "--stop-words",
    metavar="PATH",
    help="Parquet files with the column 'word' (default: English)",
)
TRIPLETS_ARG = argument(
    "triplets", help="Parquet files of user_id, song_id, plays and delivery"
)
