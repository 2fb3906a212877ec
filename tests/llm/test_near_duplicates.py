"""Tests for the Chosen Path similarity join (against an all-pairs reference) and connected components."""

import random

import numpy as np
import pytest

from tastemill.llm import leaf_links, near_duplicates, queries
from tastemill.llm.chosen_path import NUM_MINHASHES, ChosenPathForest
from tastemill.llm.components import connected_components
from tastemill.llm.near_duplicates import SimilarityConfig
from tests.comparing import collect_sorted_tuples
from tests.llm import plain


def collect_components(report) -> dict:
    rows = report.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicate_classes_on_sample_data(spark, sample_dir, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in sample("documents")}
    assert collect_components(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == plain.find_duplicate_components(texts, 3, 85)


def test_matches_pairs_at_threshold_but_not_below(corpus):
    texts = [
        plain.generate_text(pair, length)
        for pair in range(400)
        for length in (104, 84 - pair // 300)
    ]
    components = collect_components(
        near_duplicates.find_duplicate_clusters(corpus(texts))
    )
    assert [components[2 * pair + 1][1] == 2 * pair for pair in range(400)] == [
        True
    ] * 300 + [False] * 100


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_trees_with_shared_sketch_meet_target_recall_at_max_depth(similarity):
    forest = ChosenPathForest()
    rng = np.random.default_rng(0)
    n_pairs = 500_000
    match_rate = rng.binomial(NUM_MINHASHES, similarity, n_pairs) / NUM_MINHASHES
    shared_nodes = np.full(n_pairs, forest.trees(similarity))
    for _ in range(forest.levels_per_count * forest.counts):
        n_branches = shared_nodes + rng.binomial(shared_nodes, 1 / similarity - 1)
        shared_nodes = rng.binomial(n_branches, match_rate)
    allowed_misses = n_pairs * (1 - forest.recall)
    assert (
        np.count_nonzero(shared_nodes == 0) <= allowed_misses + 3 * allowed_misses**0.5
    )


def test_tree_count_at_extreme_similarities():
    assert ChosenPathForest().trees(1.0) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathForest().trees(0.01)


def test_duplicate_cluster_split_across_tasks_stays_connected(
    corpus, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(leaf_links, "TASK_WEIGHT", 12_000)
    variants = [
        apply_word_edits(plain.generate_text(0, 150), 1 + n % 6, n) for n in range(200)
    ]
    derived_variants = [
        apply_word_edits(text, 1, -n) for n, text in enumerate(variants[5::6], 1)
    ]
    templated = [
        f"{plain.generate_text(1, 40)} {plain.generate_text(n, 12)}"
        for n in range(2, 120)
    ]
    texts = dict(enumerate(variants + derived_variants + templated))
    report = near_duplicates.find_duplicate_clusters(
        corpus(texts.items()), SimilarityConfig(3, 85), ChosenPathForest(leaf_size=8)
    )
    assert collect_components(report) == plain.find_duplicate_components(texts, 3, 85)


def test_edge_case_rows(corpus):
    long_text = plain.generate_text(0, 50_000)
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "a",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        long_text,
        apply_word_edits(long_text, 50, 1),
    ]
    rows = [*enumerate(texts), (-(2**62), "a"), (2**62, "a b")]
    docs = plain.with_clashing_columns(corpus([*rows, rows[5], (None, "no id")]))
    expected = plain.find_duplicate_components(dict(rows), 5, 80)
    assert collect_components(near_duplicates.find_duplicate_clusters(docs)) == expected
    deduplicated = near_duplicates.deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id") == sorted(
        {(root,) for _, root in expected.values()}
    )


def test_empty_table(corpus):
    assert near_duplicates.find_duplicate_clusters(corpus([])).count() == 0


def test_intersection_sizes_with_rare_and_common_elements():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(
            np.append(rng.integers(3000, size=4000), rng.integers(10**5, size=500))
        )
        for _ in range(40)
    ]
    overlaps = leaf_links._intersection_sizes(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )
    assert all(
        overlaps[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a in range(40)
        for b in range(a)
    )


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
        (101, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 400), 500)
    ]
    assert (
        collect_sorted_tuples(connected_components(table(edges, "a bigint, b bigint")))
        == expected
    )
