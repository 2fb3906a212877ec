"""A trigram inverted index, and Boolean trigram queries derived from regular expressions.

Every match of a pattern contains certain trigrams. Documents without them cannot match, so the
index prunes them without scanning their text. Trigrams are lowercased and limited to printable
ASCII; any other character in a pattern just ends the current literal sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tastemill.sources.scratch import stage

_INDEXED_CHARS = "[!-~]"
# A subpattern matching more exact strings than this is split, which lowers selectivity but never misses a match.
_MAX_EXACT_STRINGS = 8
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Java and Python interpret nested or intersected character classes, \v and the u and x flags differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every document."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether the ``doc_trigrams`` array satisfies the query."""
        conditions = (
            (
                array_contains(doc_trigrams, p)
                if isinstance(p, str)
                else p.holds(doc_trigrams)
            )
            for p in self.parts
        )
        return reduce(and_ if self.needs_all else or_, conditions, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    flattened = set().union(
        *(
            part.parts if isinstance(part, TrigramQuery) and part.needs_all else {part}
            for part in parts
        )
    )
    return TrigramQuery(True, frozenset(flattened))


def any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match of ``pattern``.

    Returns ``MATCH_ALL`` if the pattern has no required trigram or uses Java-specific syntax.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index whose ``postings`` have a ``trigram`` and ``doc_id`` per distinct trigram of each text."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> TrigramIndex:
        """Index all trigrams, so the index can be reused for rules added later. Requires no shuffle."""
        tokens = array_distinct(
            regexp_extract_all(lower("text"), lit(f"{_INDEXED_CHARS}{{3,}}"), 0)
        )
        trigrams = regexp_extract_all(
            array_join(tokens, " "), lit(f"(?=({_INDEXED_CHARS}{{3}}))"), 1
        )
        return cls(
            stage(
                docs.select(
                    "doc_id", explode(array_distinct(trigrams)).alias("trigram")
                )
            )
        )

    def candidates(self, queries: Mapping[int, TrigramQuery]) -> DataFrame:
        """Return each ``doc_id`` that satisfies any of ``queries``, with the matching query ids in ``satisfied``.

        Only the posting lists of the queried trigrams are shuffled, and a single aggregation intersects them all.
        """
        query_trigrams = sorted(
            set().union(*(query.trigrams() for query in queries.values()))
        )
        postings = self.postings.filter(col("trigram").isin(query_trigrams))
        trigrams_by_doc = postings.groupBy("doc_id").agg(
            collect_set("trigram").alias("present")
        )
        query_ids = (
            when(query.holds(col("present")), query_id)
            for query_id, query in queries.items()
        )
        satisfied = array_compact(array(*query_ids)).cast("array<int>")
        return trigrams_by_doc.select("doc_id", satisfied.alias("satisfied")).filter(
            size("satisfied") > 0
        )


def _to_query(analysis: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a subpattern's set of exact strings to a query. An existing query is returned unchanged."""
    if isinstance(analysis, TrigramQuery):
        return analysis
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in analysis
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | TrigramQuery:
    subqueries: list[TrigramQuery] = []
    exact_strings = {""}
    for operator, argument in items:
        analysis = _analyse_item(operator, argument)
        if isinstance(analysis, TrigramQuery):
            subqueries += [_to_query(exact_strings), analysis]
            exact_strings = {""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            subqueries.append(_to_query(exact_strings))
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        all_of([*subqueries, _to_query(exact_strings)]) if subqueries else exact_strings
    )


def _analyse_item(operator: int, argument) -> set[str] | TrigramQuery:
    if operator is syntax.LITERAL:
        return (
            {chr(argument).lower()}
            if re.fullmatch(_INDEXED_CHARS, chr(argument))
            else MATCH_ALL
        )
    if operator is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
        return _analyse_alternation(
            [
                _analyse_item(syntax.LITERAL, code)
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if operator is syntax.IN:
        return _analyse_alternation([_analyse_item(*member) for member in argument])
    if operator is syntax.BRANCH:
        return _analyse_alternation(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if operator is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if operator in _REPEATS:
        min_repeats, max_repeats, body = argument
        if min_repeats == 0:
            return (
                _analyse_alternation([{""}, _analyse_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
        prefix_analysis = _analyse_sequence([*body] * min(min_repeats, 3))
        return (
            prefix_analysis
            if min_repeats == max_repeats <= 3
            else _to_query(prefix_analysis)
        )
    return {""} if operator in _ZERO_WIDTH else MATCH_ALL


def _analyse_alternation(
    alternatives: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(alternative, set) for alternative in alternatives)
        and len(set().union(*alternatives)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*alternatives)
    return any_of(_to_query(alternative) for alternative in alternatives)
