"""Finding, listing and replacing stretches of a text with built-in functions.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``. Positions count code points
from 0, the end is exclusive, and the rank is the place of the span's rule, so sorting spans orders
them by start and then by rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    greatest,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tastemill.functions.evaluation import let
from tastemill.llm.expressions import matches, prefix_sums

_MATCHES_SCHEMA = "struct<rank:int,kind:string,values:array<string>,gaps:array<string>,accepted:array<boolean>>"
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


@dataclass(frozen=True)
class Rule:
    """A regular expression that matches no empty string, and a test that each of its matches must pass."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def find_spans(text: Column, rules: Iterable[tuple[Rule, Column]]) -> Column:
    """The sorted spans of each rule's leftmost, non-overlapping matches, in the rows where its condition holds.

    A match that fails its rule's test is dropped, and no shorter one is tried in its place.
    """

    def matched(rank: int, rule: Rule) -> Column:
        def described(values: Column) -> Column:
            gaps = split(text, rule.pattern)
            verdicts = transform(values, lambda value: rule.accepts(value))
            return when(
                size(values) > 0,
                struct(lit(rank), lit(rule.kind), values, gaps, verdicts),
            )

        return let(matches(text, rule.pattern), described).cast(_MATCHES_SCHEMA)

    def located(found: Column) -> Column:
        def span(value: Column, end: Column) -> Column:
            return struct(end - length(value), found["rank"], end, found["kind"], value)

        values = found["values"]
        ends = prefix_sums(
            transform(
                values, lambda value, at: length(found["gaps"][at]) + length(value)
            )
        )
        return F.filter(
            zip_with(values, ends, span), lambda _, at: found["accepted"][at]
        )

    by_rule = array(
        *(
            when(condition, matched(rank, rule))
            for rank, (rule, condition) in enumerate(rules)
        )
    )
    with_matches = array_compact(by_rule.cast(f"array<{_MATCHES_SCHEMA}>"))
    return sort_array(flatten(transform(with_matches, located)).cast(_SPANS_SCHEMA))


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def stretch(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def extract_substrings(text: Column, stretches: Column) -> Column:
    """The part of ``text`` in each :func:`stretch`.

    They are cut from a fixed-width encoding, since ``substring`` walks a string from its start every time.
    """

    def cut(wide: Column, part: Column) -> Column:
        start = greatest(part["start"], lit(0))
        piece = substring(wide, 4 * start + 1, 4 * (part["end"] - start))
        # The leading space keeps the decoder from swallowing a first character that looks like a byte order mark.
        return substr(
            decode(concat(lit(" ".encode("utf-32-be")), piece), "UTF-32"), lit(2)
        )

    pieces = let(
        encode(text, "UTF-32"),
        lambda wide: transform(stretches, lambda part: cut(wide, part)),
    )
    return when(size(stretches) > 0, pieces).otherwise(array().cast("array<string>"))


def placeholder(span: Column) -> Column:
    return concat(lit("["), span["kind"], lit("]"))


def replace_spans(
    text: Column, spans: Column, substitute: Callable[[Column], Column] = placeholder
) -> Column:
    """``text`` with every span replaced. Spans that overlap go together, under the substitute of the first."""

    def edge(at: Column, step: int, span: Column) -> Column:
        longest_first = (-span["end"]).alias("order")
        return struct(
            at.alias("at"),
            lit(step).alias("step"),
            longest_first,
            substitute(span).alias("label"),
        )

    def outermost(edges: Column) -> Column:
        depths = prefix_sums(edges["step"])
        return let(
            depths,
            lambda depth: F.filter(
                edges, lambda e, i: depth[i] == greatest(e["step"], lit(0))
            ),
        )

    def rewritten(edges: Column) -> Column:
        openings = F.filter(edges, lambda e: e["step"] > 0)
        closings = F.filter(edges, lambda e: e["step"] < 0)
        starts = array_prepend(closings["at"], 0)
        ends = array_append(openings["at"], length(text))
        kept = extract_substrings(text, zip_with(starts, ends, stretch))
        return array_join(
            zip_with(
                kept, openings["label"], lambda part, label: concat_ws("", part, label)
            ),
            "",
        )

    both_edges = transform(
        spans,
        lambda span: array(edge(span["start"], 1, span), edge(span["end"], -1, span)),
    )
    outer_edges = let(sort_array(flatten(both_edges)), outermost)
    return when(size(spans) > 0, let(outer_edges, rewritten)).otherwise(text)
