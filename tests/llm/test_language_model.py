"""Tests for the Pitman-Yor sampler against exact enumeration, and the distributed model against reference counts."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tastemill.llm import pair_counts, queries
from tastemill.llm.language_model import LanguageModel, SamplingConfig
from tastemill.llm.packets import pack, unpack
from tastemill.llm.restaurants import (
    DishCounts,
    ParentRestaurant,
    PitmanYorPrior,
    stirling_ratios,
)
from tests.comparing import collect_sorted_tuples
from tests.llm import plain

FAST_SAMPLING = SamplingConfig(burn_in=0, samples=2)


def tokens(text: str | None) -> list:
    return [*plain.words(plain.lower(text)), None]


def assert_counts_agree(report: dict, texts: dict, training: list) -> None:
    counts = Counter(token for text in training for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        freqs = [counts[token] for token in tokens(texts[doc_id])]
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert row.add_one_score == pytest.approx(
            sum(math.log10((freq + 1) / denominator) for freq in freqs), rel=1e-9
        )


@cache
def stirling(customers: int, tables: int, discount: float) -> float:
    if not 0 < tables < customers:
        return float(tables == customers)
    existing_table_term = (customers - 1 - discount * tables) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def test_sample_report_matches_reference_and_beats_baseline(spark, sample_dir, sample):
    scores = queries.language_model_scores(spark, sample_dir)
    report = plain.collect_by_key(
        scores.withColumnRenamed("base_score", "add_one_score")
    )
    texts = {doc["doc_id"]: doc["text"] for doc in sample("documents")}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in report.items()
    )
    assert_counts_agree(
        report,
        texts,
        [text for doc_id, text in texts.items() if not report[doc_id].held_out],
    )
    assert {row.train_tokens for row in report.values()} == {
        sum(r.n_tokens for r in report.values() if not r.held_out)
    }
    held_out = [row for row in report.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(
        row.add_one_score for row in held_out
    )


def test_model_uses_context_and_is_partition_invariant(
    corpus, monkeypatch, without_broadcasts
):
    rng = random.Random(0)
    docs = corpus(
        [
            " ".join(rng.choices(["left over here", "right down there"], k=10))
            for _ in range(200)
        ]
    )
    expected = LanguageModel.fit(docs.coalesce(1), sampling=FAST_SAMPLING).score(docs)
    assert collect_sorted_tuples(expected, "perplexity")[-1] < (1.5,)
    monkeypatch.setattr(pair_counts, "TASKS_PER_MERGE", 2)
    repartitioned = docs.repartition(5)
    assert collect_sorted_tuples(
        LanguageModel.fit(repartitioned, sampling=FAST_SAMPLING).score(repartitioned)
    ) == collect_sorted_tuples(expected)


def test_probabilities_sum_to_one_when_hot_key_is_split(corpus, monkeypatch):
    monkeypatch.setattr(pair_counts, "TEXTS_PER_SAMPLED_TEXT", 1)
    rng, words = random.Random(0), plain.words(plain.generate_text(0, 40))
    texts = [
        " ".join(rng.choices(["the"] * 40 + words, k=rng.randrange(30)))
        for _ in range(200)
    ]
    model = LanguageModel.fit(corpus(texts), sampling=FAST_SAMPLING)
    assert model.layout.parts.max() > 2

    # A text's probability is the product of its bigram probabilities, so texts of up to two words determine all others.
    words += ["the", "unknown"]
    test_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    probs = 10 ** np.array(
        [
            score
            for _, score in collect_sorted_tuples(
                model.score(corpus(test_texts)), "doc_id", "score"
            )
        ]
    )
    one_word_probs = probs[1 : len(words) + 1]
    two_word_probs = probs[len(words) + 1 :].reshape(len(words), -1)
    prefix_probs = np.linalg.solve(
        np.eye(len(words)) - two_word_probs / one_word_probs, one_word_probs
    )
    assert probs[0] + prefix_probs.sum() == pytest.approx(1)


def test_handles_edge_case_rows(corpus):
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \n",
                "A a É é",
                "the " * 60_000,
                plain.generate_text(0, 50_000),
            ]
        )
    ) | {-(2**62): "a \0"}
    training = [*list(texts.items())[:5], (3, texts[3]), (None, "no id")]
    model = LanguageModel.fit(
        plain.with_clashing_columns(corpus(training)), sampling=FAST_SAMPLING
    )
    report = model.score(
        plain.with_clashing_columns(corpus([*texts.items(), *training[3:]]))
    )
    assert_counts_agree(
        plain.collect_by_key(report), texts, [text for _, text in training]
    )
    assert model.score(corpus([])).count() == 0


def test_fits_on_empty_corpus(corpus):
    report = LanguageModel.fit(corpus([]), sampling=FAST_SAMPLING).score(
        corpus(["a b"])
    )
    assert collect_sorted_tuples(report, "n_tokens", "n_known", "score") == [
        (3, 0, 0.0)
    ]


def test_sampled_table_counts_match_exact_conditionals():
    prior = PitmanYorPrior(discount=0.6, strength=2.0)
    parent = ParentRestaurant(100, 13, 4)
    n_samples = 40_000
    customers = 7
    dishes = DishCounts(np.full(n_samples, customers), np.full(n_samples, 3))
    rng = np.random.default_rng(0)
    stirling_numbers = [
        stirling(customers, tables, 0.6) for tables in range(1, customers + 1)
    ]
    n_tables = np.arange(customers)

    parent_dishes = DishCounts(np.full(n_samples, 20), np.full(n_samples, 2))
    parent_probs = (17 + n_tables - 0.6 * 2 + (2.0 + 0.6 * 13) / 5) / (
        2.0 + 97 + n_tables
    )
    cases = [
        (prior.parent_tables(dishes, parent, rng), (2.0 + 0.6 * (10 + n_tables)) / 5),
        (
            prior.context_tables(
                dishes, np.full(n_samples, 9), parent_dishes, parent, rng
            ),
            (2.0 + 0.6 * (6 + n_tables)) * parent_probs,
        ),
    ]
    for samples, new_table_weights in cases:
        weights = np.cumprod(new_table_weights) * stirling_numbers
        assert np.bincount(samples)[1:] / n_samples == pytest.approx(
            weights / weights.sum(), abs=0.01
        )


def test_stirling_ratios_for_large_counts_match_closed_form_at_half_discount():
    customers = np.array([5, 400, 10**4, 10**4, 10**9])
    tables = np.array([2, 399, 1, 5000, 10**5])
    expected = 4 * (customers - tables) / (tables * (2 * customers - tables - 1))
    assert stirling_ratios(customers, tables, 0.5) == pytest.approx(expected, rel=1e-4)


def test_pack_unpack_round_trip():
    columns = [[], [0, 0], [1, 255], [256, 2**40], [-1, -(2**63), 2**63 - 1]]
    assert [
        list(column)
        for column in unpack(pack(*(np.array(c, np.int64) for c in columns)))
    ] == columns
