"""Tests for phrase search, proximity search and benchmark decontamination."""

import random

from tastemill.llm import decontamination, queries
from tastemill.llm.corpus import SCHEMAS
from tastemill.llm.phrase_index import PhraseIndex
from tests.comparing import collect_sorted_tuples
from tests.llm import plain


def test_sample_report_matches_reference(spark, sample_dir, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in sample("documents")}
    expected = plain.compute_contamination(
        texts, [(item["item_id"], item["text"]) for item in sample("benchmark")]
    )
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        n_words, n_hit, items = expected[row.doc_id]
        digest = plain.sha256(",".join(sorted(map(str, items))))
        assert tuple(row)[1:6] == (
            n_words,
            n_hit,
            len(items),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )


def test_handles_edge_case_rows(corpus, table, without_broadcasts):
    rng = random.Random(0)
    passage = plain.generate_text(1, 20)
    items = [
        (1, passage),
        (1, passage),
        (2, "Éa"),
        (10, "b a B"),
        (3, None),
        (4, "?!"),
        (None, "c c c c"),
    ]
    items += [(5, "z " * 14), (6, f"{passage} unheard of"), (7, "never seen")]
    texts = [
        None,
        "",
        passage.upper(),
        "éa ÉA",
        f"{plain.generate_text(2, 40_000)},{passage}",
        "z " * 3000,
    ]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(20)]
    rows = [*enumerate(texts), (2, texts[2]), (3, "a lesser text"), (None, passage)]
    docs = plain.with_clashing_columns(corpus(rows))
    report = decontamination.detect_contamination(
        docs, table(items, SCHEMAS["benchmark"])
    ).collect()
    assert len(report) == len(texts)
    actual = {row.doc_id: (row.n_words, row.n_hit, set(row["items"])) for row in report}
    assert actual == plain.compute_contamination(dict(enumerate(texts)), items)


def test_proximity_search_respects_slop(corpus, table):
    texts = [
        "x rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b x x c d",
        "rare b x x x c d",
        "b c d " * 3,
    ]
    index = PhraseIndex.build(corpus(texts))
    phrases = table(
        [(7, ["rare", "b", "c", "d"])], "phrase_id bigint, terms array<string>"
    )
    columns = ("doc_id", "start", "displacement")
    assert collect_sorted_tuples(index.search(phrases), *columns) == [(0, 1, 0)]
    assert collect_sorted_tuples(index.search(phrases, slop=2), *columns) == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 2),
    ]


def test_removes_only_contaminated_documents(corpus, table):
    passage = plain.generate_text(1, 13)
    docs = plain.with_clashing_columns(
        corpus([f"{passage} {plain.generate_text(2, n)}" for n in (247, 248)] + [None])
    )
    clean_docs = decontamination.decontaminate(
        docs, table([(1, passage)], SCHEMAS["benchmark"])
    )
    assert (
        clean_docs.columns == docs.columns
        and collect_sorted_tuples(clean_docs) == collect_sorted_tuples(docs)[1:]
    )


def test_handles_empty_tables(corpus, table):
    assert (
        decontamination.detect_contamination(
            corpus([]), table([(1, "a b")], SCHEMAS["benchmark"])
        ).count()
        == 0
    )
    report = decontamination.detect_contamination(
        corpus(["a b"]), table([], SCHEMAS["benchmark"])
    )
    assert collect_sorted_tuples(report, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
