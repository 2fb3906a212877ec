"""Tests for the toxicity clause grammar and learned lexicon. The abusive sentences are synthetic."""

import zlib

import numpy as np
import pytest

from tastemill.errors import ModelTooLargeError
from tastemill.llm import grammar, queries, toxicity
from tastemill.llm.corpus import SCHEMAS, load
from tastemill.llm.grammar import (
    INSULT,
    NEGATOR,
    OTHER,
    PAUSE,
    REPORTER,
    STOP,
    TARGET,
    THREAT,
)
from tastemill.llm.toxicity import ToxicityModel
from tests.comparing import collect_sorted_tuples
from tests.llm import plain


@pytest.mark.parametrize(
    ("symbols", "weight"),
    [
        ([OTHER, TARGET], 0),
        ([INSULT], 1),
        ([TARGET, OTHER, OTHER, INSULT], 2),
        ([TARGET, STOP, INSULT], 1),
        ([TARGET, OTHER, NEGATOR, OTHER, INSULT], 0.2),
        ([NEGATOR, PAUSE, TARGET, INSULT], 2),
        ([REPORTER, TARGET, OTHER, NEGATOR, OTHER, INSULT], 0.05),
        ([REPORTER, STOP, INSULT, INSULT], 2),
        ([THREAT, OTHER, OTHER], 0),
        ([THREAT, OTHER, TARGET], 2.5),
        ([NEGATOR, OTHER, OTHER, THREAT, TARGET], 0.25),
    ],
)
def test_clause_weights(symbols, weight):
    assert grammar.build_abuse_automaton().matches(np.array([*symbols, STOP]))[
        1
    ].sum() == pytest.approx(weight)


def test_predictions_depend_on_clause_context(corpus):
    toxic = [
        "You are an IDIOT.",
        "I will kill you",
        "You’re a moron!",
        f"{plain.generate_text(0, 50_000)} you loser",
    ]
    clean = [
        "You are not an idiot.",
        "He said you are an idiot.",
        "Kill the process.",
        "I would never hurt you.",
    ]
    clean += ["What a stupid bug.", None, "", "?!"]
    rows = [*enumerate(toxic + clean), (0, toxic[0]), (None, toxic[0])]
    docs = plain.with_clashing_columns(corpus(rows))
    model = ToxicityModel.seeded()
    assert [
        row[1]
        for row in collect_sorted_tuples(model.score(docs), "doc_id", "predicted")
    ] == [1] * 6 + [0] * len(clean)
    assert collect_sorted_tuples(model.filter(docs)) == collect_sorted_tuples(docs)[6:]


def test_toxicity_scores_on_large_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    report = plain.collect_by_key(queries.toxicity_scores(spark, data_dir))
    assert len(report) == load(spark, data_dir, "documents").count()
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in load(spark, data_dir, "labels").collect()
        if report[label.doc_id].held_out
    ]
    for toxic, min_recall in ((0, 0.99), (1, 0.88)):
        assert (
            np.mean(
                [
                    report[row.doc_id].predicted == toxic
                    for row in held_out
                    if row.toxic == toxic
                ]
            )
            >= min_recall
        )


def test_learns_insults_and_inflections_but_not_incidental_words(corpus, table):
    toxic = [
        f"{plain.generate_text(n, 20)} blorg{'aeiou'[n % 5]}n grumbo {'bystander' * (n < 8)}"
        for n in range(60)
    ]
    texts = toxic + [plain.generate_text(n, 22) for n in range(60, 300)]
    labels = [(n, None, int(n < 60)) for n in range(300)] + [
        (None, None, 1),
        (5, None, None),
        (7, None, 1),
    ]
    model = ToxicityModel.fit(corpus(texts), table(labels, SCHEMAS["labels"]))
    scores = model.score(
        corpus(
            [
                "blorgish grumbo",
                "you blorgest",
                "a bystander saw a bystander",
                "not a grumbo",
            ]
        )
    )
    assert collect_sorted_tuples(scores, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


@pytest.fixture
def fitted(corpus, table):
    """Return a function that fits a model on the given toxic texts plus 240 clean ones."""

    def fit(toxic: list[str]) -> ToxicityModel:
        texts = toxic + [plain.generate_text(n, 22) for n in range(1000, 1240)]
        labels = [(n, None, int(n < len(toxic))) for n in range(len(texts))]
        return ToxicityModel.fit(corpus(texts), table(labels, SCHEMAS["labels"]))

    return fit


def test_near_duplicates_of_long_toxic_text_count_once(corpus, fitted):
    short_texts = [f"{plain.generate_text(n, 20)} you grumbo" for n in range(1, 21)]
    near_duplicates = [
        f"{plain.generate_text(0, 5000)} you idiot {n}" for n in range(30)
    ]
    model = fitted(short_texts + near_duplicates)
    baseline_model = fitted(short_texts + near_duplicates[:1])
    assert collect_sorted_tuples(
        model.score(corpus(["you grumbo", plain.generate_text(0, 200)])),
        "doc_id",
        "predicted",
    ) == [(0, 1), (1, 0)]
    assert model.entries == baseline_model.entries
    assert model.weights == pytest.approx(baseline_model.weights, abs=1e-3)


def test_learns_all_predictive_words(fitted):
    insults = plain.words(plain.generate_text(0, 4500))
    rng = np.random.default_rng(0)
    assert set(insults) <= set(
        fitted([" ".join(rng.permutation(insults)) for _ in range(5)]).entries
    )


def test_rejects_oversized_lexicon(fitted, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_INSULTS", 1)
    with pytest.raises(ModelTooLargeError):
        fitted([f"{plain.generate_text(n, 20)} grumbo" for n in range(20)])


def test_empty_tables(corpus, table):
    model = ToxicityModel.fit(corpus([]), table([], SCHEMAS["labels"]))
    assert (
        model.entries == ToxicityModel.seeded().entries
        and model.score(corpus([])).count() == 0
    )
