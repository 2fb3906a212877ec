"""Tests for data mixing: per-source targets, block scheduling and output texts."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tastemill.llm import mixing, queries
from tests.comparing import collect_sorted_tuples
from tests.llm import plain


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped: dict = {}
    while True:
        remaining, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        shares = {
            name: remaining * weight / uncapped_weight
            for name, weight in weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 2 * sizes[name]]
        if not over_cap:
            return shares | capped
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del weights[name]


def assert_usage_matches_recipe(usage: list, docs: list[tuple]) -> None:
    assert {row.doc_id: row.size for row in usage} == {
        doc[0]: len(plain.words(doc[1])) for doc in docs
    }
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= 2 * row.size


def make_skewed_docs() -> list[tuple]:
    sources = ["big"] * 12 + ["Z", "a", "é", "😀", "\uffff", "", None, None]
    docs = [
        (
            n,
            f" {plain.generate_text(n, 3 + 7 * n % 50)}\n",
            "en",
            sources[n % len(sources)],
        )
        for n in range(80)
    ]
    return [
        *docs,
        (80, None, None, "wordless"),
        (81, " ", None, "big"),
        (82, plain.generate_text(0, 30_000), "en", "big"),
    ]


def test_source_mix_on_sample_data(spark, sample_dir, sample):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample("documents")]
    assert_usage_matches_recipe(queries.source_mix(spark, sample_dir).collect(), docs)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(
    corpus, without_broadcasts
):
    docs = make_skewed_docs()
    docs_df = plain.with_clashing_columns(
        corpus([*docs, docs[0], (None, "no id", "en", "a")])
    )
    first, second = (
        mixing.plan_mix(docs_df.repartition(n), queries.TRAINING_MIX) for n in (1, 5)
    )
    assert_usage_matches_recipe(first.usage().collect(), docs)
    assert collect_sorted_tuples(first.pieces) == collect_sorted_tuples(second.pieces)


def test_texts_are_packed_into_fixed_size_blocks(corpus):
    docs = make_skewed_docs()
    config = mixing.MixConfig(
        {"big": 3, "a": 1, None: 1}, volume=1.2, epochs=2, block_words=64
    )
    chunks = (
        mixing.plan_mix(plain.with_clashing_columns(corpus(docs)), config)
        .texts()
        .orderBy("slot", "offset")
        .collect()
    )
    texts = {doc[0]: doc[1] for doc in docs}
    block_sizes = defaultdict(Counter)
    words_by_doc = {doc_id: plain.words(text) for doc_id, text in texts.items()}
    for chunk in chunks:
        assert (
            plain.words(chunk.text)
            == words_by_doc[chunk.doc_id][
                chunk.first_word : chunk.first_word + chunk.n_words
            ]
        )
        assert chunk.text == texts[chunk.doc_id] or chunk.n_chars == len(chunk.text)
        assert (
            chunk.offset == block_sizes[chunk.source][chunk.slot]
            and chunk.size == "size"
        )
        block_sizes[chunk.source][chunk.slot] += chunk.n_words
    assert set(block_sizes) == {"big", "a", None}
    assert all(
        set(list(blocks.values())[:-1]) == {64} for blocks in block_sizes.values()
    )


def test_schedule_follows_van_der_corput_sequence(table):
    block_counts = {"a": 700, "b": 1, "none": 0, "c": 299, "d": 100}
    bounds = {
        name: (end - block_counts[name], end)
        for name, end in zip(block_counts, accumulate(block_counts.values()))
    }
    rows = [(name, *pair) for name, pair in bounds.items()]
    sources = table(rows, "source_key string, first_cell bigint, end_cell bigint")
    expected, seen = [], Counter()
    for cell in (int(f"{i:011b}"[::-1], 2) for i in range(2048)):
        for name in (
            name for name, (start, end) in bounds.items() if start <= cell < end
        ):
            expected.append((len(expected), name, seen[name]))
            seen[name] += 1
            assert abs(seen[name] - len(expected) * block_counts[name] / 1100) < 4
    assert collect_sorted_tuples(mixing.schedule_slots(sources)) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_empty_mix(corpus, texts):
    plan = mixing.plan_mix(corpus(texts), queries.TRAINING_MIX)
    assert collect_sorted_tuples(plan.usage(), "target", "taken") == [(0.0, 0)] * len(
        texts
    )
    assert plan.texts().count() == 0


@pytest.mark.parametrize(
    "fault", [{"weights": ()}, {"weights": (0.5,)}, {"weights": (1,), "epochs": 0}]
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        mixing.MixConfig(**fault)
