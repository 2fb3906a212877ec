"""Column expressions over words and arrays, made of built-in functions alone."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tastemill.functions.evaluation import let

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_CHUNK_SIZE = 256


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def matches(text: Column, pattern: str = WORD) -> Column:
    """All matches of ``pattern``; by default the words between white space."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """The numbers from 0 to ``count - 1``; none if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda so_far, number: so_far + number)


def prefix_sums(numbers: Column) -> Column:
    """For each integer, the sum up to and including it.

    Appending copies an array, so the sums are built in short runs; a single run would take quadratic time.
    """

    def sums_from(start: Column, run: Column) -> Column:
        return aggregate(
            run,
            array(start),
            lambda sums, n: concat(sums, array(element_at(sums, -1) + n)),
        )

    def joined(runs: Column) -> Column:
        starts = F.slice(
            sums_from(lit(0), transform(runs, lambda run: total(run))), 1, size(runs)
        )
        return flatten(
            zip_with(
                starts,
                runs,
                lambda start, run: F.slice(
                    sums_from(start, run), 2, _PREFIX_SUM_CHUNK_SIZE
                ),
            )
        )

    def cut(values: Column) -> Column:
        count = ceil(size(values) / _PREFIX_SUM_CHUNK_SIZE).cast("int")
        return transform(
            index_range(count),
            lambda run: F.slice(
                values, run * _PREFIX_SUM_CHUNK_SIZE + 1, _PREFIX_SUM_CHUNK_SIZE
            ),
        )

    return let(let(numbers, cut), joined)


def interval_union_length(intervals: Column) -> Column:
    """How many positions, from 0, lie in any of ``intervals``: structs of ``start`` and an exclusive ``end``."""

    def extend(state: Column, interval: Column) -> Column:
        reach = greatest(state["reach"], interval["end"])
        count = state["count"] + reach - greatest(state["reach"], interval["start"])
        return struct(count.alias("count"), reach.alias("reach"))

    nothing = struct(lit(0).alias("count"), lit(0).alias("reach"))
    return aggregate(sort_array(intervals), nothing, extend)["count"]
