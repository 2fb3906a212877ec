"""Tests for document quality metrics, the host-level Beta prior and filtering decisions."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tastemill.llm import quality, queries
from tests.llm import plain

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def get_quality_counts(row):
    return tuple(row[name] for name in COUNT_COLUMNS)


def test_host_quality_on_sample_data(spark, sample_dir, sample):
    report = plain.collect_by_key(queries.host_quality(spark, sample_dir))
    assert len(report) == len(sample("documents"))
    for doc in sample("documents"):
        row = report[doc["doc_id"]]
        assert get_quality_counts(row) == plain.compute_quality_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean(
            [
                report[label["doc_id"]].kept
                for label in sample("labels")
                if label["quality"]
            ]
        )
        > 0.9
    )


def test_edge_case_rows(corpus):
    texts = [
        None,
        "",
        " \t\n",
        "a\n\na\n \n \na\r\n",
        "x " * 6,
        "a b c d e a b c d e f",
        "😀 é é #<>",
    ]
    texts += [
        plain.generate_text(1, 60_000) + " " + plain.generate_text(1, 7),
        "la " * 50_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    result = quality.evaluate_quality(
        plain.with_clashing_columns(corpus(rows))
    ).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: get_quality_counts(row) for row in result} == {
        doc_id: plain.compute_quality_counts(text) for doc_id, text in rows
    }


def test_empty_table(corpus):
    assert quality.evaluate_quality(corpus([])).count() == 0


def test_rejects_host_only_with_sufficient_evidence(corpus, without_broadcasts):
    page_counts = {"spam": (40, 36), "new": (1, 1)} | {
        f"good{n}": (30, n % 4) for n in range(12)
    }
    rows = [
        (
            100 * host_idx + page,
            "too short" if page < n_failed else plain.generate_text(page, 30),
            "en",
            host,
        )
        for host_idx, (host, (n_pages, n_failed)) in enumerate(page_counts.items())
        for page in range(n_pages)
    ]
    result = quality.evaluate_quality(corpus(rows)).collect()
    assert {row.host for row in result if not row.host_accepted} == {"spam"}
    assert all(row.kept == (row.host != "spam" and row.n_words == 30) for row in result)


def test_fit_beta_prior_recovers_true_parameters(table):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = table(
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_docs bigint, n_failed bigint",
    )
    assert quality.fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_urls_are_grouped_by_domain(table):
    urls = table(
        [
            ("https://WWW.Example.org/a?b",),
            ("http://example.org",),
            ("a feed",),
            (None,),
        ],
        "url string",
    )
    hosts = [row[0] for row in urls.select(quality.extract_host(col("url"))).collect()]
    assert hosts == ["example.org", "example.org", "a feed", ""]
