"""Tests for PII entities, quasi-identifiers and text sanitisation. All names, addresses and numbers are synthetic."""

import random

import pytest

from tastemill.llm import personal_data, queries
from tastemill.llm.personal_data import PrivacyPolicy
from tastemill.llm.spans import Rule
from tests.comparing import collect_sorted_tuples
from tests.llm import plain


def make_office_emails() -> list[str]:
    """Build emails where Quillon and Üzbach co-occur with one address, while "mail" and other q-words are common."""
    signed = [
        f"{plain.generate_text(n, 20)} mail Quillon Üzbach ab@example.org {plain.generate_text(-n, 20)}"
        for n in range(1, 21)
    ]
    background = [
        f"quite some mail {plain.generate_text(n, 10)}" for n in range(100, 300)
    ]
    return ["Ask QUILLON or Üzbach by mail.", *signed, *background]


def test_personal_data_spans_on_sample_data(spark, sample_dir, sample):
    report = plain.collect_by_key(queries.personal_data_spans(spark, sample_dir))
    assert len(report) == len(sample("documents"))
    for doc in sample("documents"):
        row = report[doc["doc_id"]]
        assert tuple(row)[1:6] == plain.compute_span_digest(
            doc["text"], plain.PII_RULES
        )
        assert bool(row.spans) == bool(plain.spans(doc["text"], plain.PII_RULES))


def test_entity_spans_match_reference_on_fuzzed_text(corpus):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "256",
        "0",
        "1.2.",
        "4111 1111",
        "11111111",
        "b.c",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0001.2.3.0255",
        "+4111 1111 1111 1111",
        "0" * 14,
    ]
    result = plain.collect_by_key(
        personal_data.detect_pii(corpus(texts), PrivacyPolicy(least_contexts=10**6))
    )
    expected = [plain.spans(text, plain.PII_RULES) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(plain.PII_RULES)
    assert [
        plain.to_span_tuples(result[n].spans) for n in range(len(texts))
    ] == expected


def test_quasi_identifiers_are_generalised_or_removed(corpus, without_broadcasts):
    texts = make_office_emails()
    result = plain.collect_by_key(personal_data.detect_pii(corpus(texts)))
    assert result[0].sanitised == "Ask q… or [removed] by mail."
    assert plain.to_span_tuples(result[0].spans) == [("term", 4, 11), ("term", 15, 21)]
    assert result[1].sanitised == texts[1].replace(
        "Quillon Üzbach ab@example.org", "q… [removed] [email]"
    )
    assert all(result[n].sanitised == texts[n] for n in range(21, len(texts)))


@pytest.mark.parametrize("n_near", [0, 10])
def test_detects_quasi_identifier_far_from_its_entity(corpus, n_near):
    near = [
        f"{plain.generate_text(n, 40)} Quillon ab@example.org" for n in range(n_near)
    ]
    far = [
        f"Quillon {plain.generate_text(n, 40)} ab@example.org"
        for n in range(n_near, 20)
    ]
    texts = near + far + make_office_emails()[21:]
    result = plain.collect_by_key(personal_data.detect_pii(corpus(texts)))
    expected = [
        text.replace("Quillon", "q…").replace("ab@example.org", "[email]")
        for text in texts
    ]
    assert [result[n].sanitised for n in range(len(texts))] == expected


def test_duplicates_with_repeated_entity_do_not_create_quasi_identifiers(corpus):
    text = " ".join(f"{plain.generate_text(n, 20)} ab@example.org" for n in range(4))
    result = personal_data.detect_pii(corpus([text] * 30 + make_office_emails()[21:]))
    assert plain.collect_by_key(result)[0].sanitised == text.replace(
        "ab@example.org", "[email]"
    )


def test_near_duplicates_edited_next_to_entity_do_not_create_quasi_identifiers(corpus):
    texts = [
        f"{plain.generate_text(0, 100)} {plain.generate_text(n, 1)} ab@example.org"
        for n in range(1, 31)
    ]
    result = personal_data.detect_pii(corpus(texts + make_office_emails()[21:]))
    assert plain.collect_by_key(result)[0].sanitised == texts[0].replace(
        "ab@example.org", "[email]"
    )


def test_custom_entity_rules_and_taxonomy(corpus):
    texts = [text.replace("ab@example.org", "gout") for text in make_office_emails()]
    generaliser = personal_data.taxonomy_generaliser({"quillon": "some"})
    policy = PrivacyPolicy(
        more_rules=[Rule("illness", r"\bgout\b")], generalise=generaliser
    )
    result = plain.collect_by_key(personal_data.detect_pii(corpus(texts), policy))
    assert (
        result[0].sanitised == "Ask some or [removed] by mail."
        and "[illness]" in result[1].sanitised
    )


def test_exact_duplicates_do_not_create_quasi_identifiers(corpus):
    result = personal_data.detect_pii(
        corpus(["rare words around ab@example.org"] * 30 + make_office_emails()[21:])
    )
    assert plain.collect_by_key(result)[0].sanitised == "rare words around [email]"


def test_sanitise_preserves_columns_of_edge_case_rows(corpus):
    long_runs = f"{'7' * 100_000} x {'a' * 100_000} {'1 ' * 50_000}x"
    expected_texts = {
        None: None,
        "": "",
        long_runs + " a@b.co": long_runs + " [email]",
        "é 10.0.0.1\ufeff," * 3000: "é [ip]\ufeff," * 3000,
        "+1 000 000 0000@b.co, 1.2.3.4@b.co": "[phone], [email]",
        "1.2.3.4+1 000 000 0000": "[ip][phone]",
    }
    rows = [(n, text, None, None, -1) for n, text in enumerate(expected_texts)]
    rows += [rows[-1], (None, *rows[-1][1:]), (0, *rows[-2][1:])]
    docs = plain.with_clashing_columns(corpus(rows))
    sanitised = personal_data.sanitise(docs)
    assert sanitised.dtypes == docs.dtypes
    expected = [
        (
            n,
            expected_texts[raw],
            -1 if expected_texts[raw] == raw else len(expected_texts[raw]),
            "spans",
        )
        for n, raw, *_ in rows
    ]
    assert sorted(
        collect_sorted_tuples(sanitised, "doc_id", "text", "n_chars", "spans"), key=str
    ) == sorted(expected, key=str)


def test_empty_table(corpus):
    assert personal_data.sanitise(corpus([])).count() == 0
