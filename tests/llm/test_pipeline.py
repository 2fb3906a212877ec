"""Tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

import corpus_pipeline
from tastemill.llm.corpus import SCHEMAS, load
from tastemill.sources.scratch import stage
from tests.llm import plain


def test_each_stage_produces_expected_output(spark, data_root, corpus):
    data_dir = str(data_root / "sf0.001")
    # Synthetic edge cases: null or empty text, a null ID, duplicates and toxic text.
    edge_cases = corpus(
        [
            (-1, None),
            (-2, ""),
            (None, "no id"),
            (-3, "twice"),
            (-3, "twice"),
            (-4, "you stupid idiot"),
        ]
    )
    docs = plain.with_clashing_columns(
        load(spark, data_dir, "documents").union(edge_cases)
    )
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    non_toxic, deduplicated, decontaminated, sanitised = stage_outputs

    labels = load(spark, data_dir, "labels").collect()
    assert {-1, -2, -3} <= non_toxic.keys() and not {None, -4} & non_toxic.keys()
    assert (
        sum((label.doc_id in non_toxic) == bool(label.toxic) for label in labels)
        <= len(labels) // 20
    )
    assert deduplicated == {
        root: non_toxic[root]
        for _, root in plain.find_duplicate_components(non_toxic, 5, 80).values()
    }
    contamination = plain.compute_contamination(
        deduplicated, load(spark, data_dir, "benchmark").collect()
    )
    assert decontaminated == {
        n: deduplicated[n]
        for n, (n_words, n_matched, _) in contamination.items()
        if not n_matched or 20 * n_matched < n_words
    }
    assert sanitised.keys() == decontaminated.keys() and docs.count() == len(sanitised)
    for doc_id, text in decontaminated.items():
        assert not plain.spans(sanitised[doc_id], plain.PII_RULES)
        assert (sanitised[doc_id] != text) == bool(plain.spans(text, plain.PII_RULES))

    sampled_words = Counter()
    for chunk in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect():
        assert chunk.text in sanitised[chunk.doc_id]
        sampled_words[chunk.source] += len(plain.words(chunk.text))
    assert abs(
        sampled_words.total()
        - 1.5 * sum(len(plain.words(text)) for text in sanitised.values())
    ) <= len(sampled_words)


def test_empty_tables(spark, table, tmp_path):
    for name, schema in SCHEMAS.items():
        table([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
