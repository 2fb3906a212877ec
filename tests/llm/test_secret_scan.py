"""Tests for trigram queries, the trigram index and secret scanning. All credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries, secret_scan
from tastemill.llm.spans import Rule
from tastemill.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    TrigramIndex,
    all_of,
    regex_to_query,
)
from tests.comparing import collect_sorted_tuples
from tests.llm import plain

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "abc", "bca", "[ab]", "[a-c]", "[^a]", ".", " ", "é", r"\b"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,4}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


def satisfies(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, part) for part in query.parts
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "C", "abc", "bca", " ", "é"]), max_size=6),
        min_size=20,
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    for text in map("".join, texts):
        assert not re.search(pattern, text) or satisfies(text, regex_to_query(pattern))


def test_builtin_rules_compile_to_expected_queries():
    assert regex_to_query(r"AKIA[A-Z0-9]+") == all_of(["aki", "kia"])
    assert [
        rule.kind
        for rule in secret_scan.RULES
        if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assignment_query = regex_to_query(secret_scan.RULES[0].pattern)
    assert satisfies("API_KEY", assignment_query) and not satisfies(
        "a passing word", assignment_query
    )


@pytest.mark.parametrize(
    "pattern", [r"\p{L}abc", r"[a-z&&[^b]]abc", r"(abc)?x", r"abc|.", r"(?iu)secret"]
)
def test_unindexable_patterns_fall_back_to_full_scan(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


def test_secret_spans_on_sample_data(spark, sample_dir, sample):
    report = {
        row.doc_id: tuple(row)[1:5]
        for row in queries.secret_spans(spark, sample_dir).collect()
    }
    assert report == {
        doc["doc_id"]: plain.compute_span_digest(doc["text"], plain.SECRET_RULES)
        for doc in sample("documents")
    }


def test_edge_case_rows(corpus, without_broadcasts):
    key = "AKIA" + "X" * 14
    texts = [
        None,
        "",
        f"😀é{key} {key[:-1]}",
        "İ TOKEN' : 'abcdef0123456789' secret=short",
        "token=token:abcdefghijklm",
    ]
    texts += [
        "f" * 200_000,
        f"{plain.generate_text(0, 30_000)} {key}",
        f"é {key}\n" * 3000,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (2, "passwd=zzzzzzzzzzzz"), (None, key)]
    result = secret_scan.scan(plain.with_clashing_columns(corpus(rows))).collect()
    expected = [
        (doc_id, plain.spans(text, plain.SECRET_RULES)) for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, plain.to_span_tuples(row.spans)) for row in result), key=str
    ) == sorted(expected, key=str)


def test_known_formats_are_redacted(corpus):
    secrets = {
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 20,
        "google_key": "AIza" + "x" * 35,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
        "url_password": "://user:xxxx@",
        "assign": "token=" + "0123456789abcdef",
    }
    result = secret_scan.scan(
        corpus([None, *(f"é {secret} z" for secret in secrets.values())])
    )
    assert [row[1] for row in collect_sorted_tuples(result, "doc_id", "redacted")] == [
        None,
        *(f"é [{kind}] z" for kind in secrets),
    ]


def test_index_is_reusable_with_new_rules(corpus):
    docs = corpus(["pin 1234", "PIN code", "nothing", "spin 99"])
    index = TrigramIndex.build(docs)
    assert collect_sorted_tuples(
        index.candidates({4: regex_to_query("pin [0-9]+")})
    ) == [(0, [4]), (1, [4]), (3, [4])]
    indexed_result = secret_scan.scan(docs, [Rule("pin", "pin [0-9]{4}")], index)
    assert collect_sorted_tuples(
        indexed_result.filter("size(spans) > 0"), "doc_id", "redacted"
    ) == [(0, "[pin]")]
    full_scan_result = secret_scan.scan(docs, [Rule("number", "[0-9]+")], index)
    assert collect_sorted_tuples(
        full_scan_result.filter("size(spans) > 0"), "doc_id"
    ) == [(0,), (3,)]


def test_empty_table(corpus):
    assert secret_scan.scan(corpus([])).count() == 0
