"""Detect credentials in text, using a trigram index to prefilter the documents for each rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, length, lit, regexp_extract

from tastemill.functions.evaluation import once
from tastemill.llm.spans import Rule, find_spans, replace_spans
from tastemill.llm.trigram_index import MATCH_ALL, TrigramIndex, regex_to_query
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import release

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY"

GENERIC_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT,
        lambda value: length(regexp_extract(value, _ASSIGNMENT, 2)) >= 12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of some widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}-----[A-Za-z0-9+/=\s]*+-----END {_KEY_LABEL}-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def scan(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: TrigramIndex | None = None
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` of detected secrets, and the ``redacted`` text for each row.

    A rule with required trigrams runs only on the candidates for its query; all other rules run
    on every text. Pass an existing ``index`` of ``docs`` to reuse it; otherwise one is built for this scan.

    Spans come from each row's own text, even with duplicate ids. Rows with a null id cannot be looked up,
    so all rules run on them. A null text has no spans and stays null. Empty input returns no rows.
    """
    queries = {
        rank: query
        for rank, rule in enumerate(rules)
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    search_index = index or TrigramIndex.build(docs)
    candidates = JoinSide.of(search_index.candidates(queries))
    if index is None:
        release(search_index.postings)

    def should_scan(rank: int) -> Column:
        return (
            col("doc_id").isNull() | array_contains("satisfied", rank)
            if rank in queries
            else lit(True)
        )

    text = col("text")
    spans = find_spans(
        text, [(rule, should_scan(rank)) for rank, rule in enumerate(rules)]
    )
    scanned_docs = candidates.onto(
        docs.select("doc_id", "text"), "doc_id", "left"
    ).withColumn("spans", once(spans))
    return scanned_docs.select(
        "doc_id", "spans", replace_spans(text, col("spans")).alias("redacted")
    )
