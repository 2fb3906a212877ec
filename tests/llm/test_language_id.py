"""Tests for the language identifier's held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
from pyspark.sql.functions import lit

from tastemill.llm import queries
from tastemill.llm.language_id import LanguageIdentifier
from tests.comparing import collect_sorted_tuples
from tests.llm import plain

# Synthetic syllables: the first three languages differ by only one syllable.
SYLLABLES = {
    "da": "ba ke li mo sø",
    "nb": "ba ke li mo sy",
    "sv": "ba ke li mo sö",
    "ru": "да не жи",
    "xx": "tl qu zz",
}


def generate_text(lang: str, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(20)
    )


def test_sample_report_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    report = plain.collect_by_key(queries.identified_languages(spark, sample_dir))
    assert len(report) == len(sample("documents")) and all(
        0 <= row.score <= 1 for row in report.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in report.items()
    )
    held_out = [doc for doc in sample("documents") if report[doc["doc_id"]].held_out]
    assert (
        np.mean([report[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.95
    )


def test_handles_similar_languages_and_edge_case_rows(corpus):
    training = [
        (n, generate_text(lang, n), lang) for lang in SYLLABLES for n in range(40)
    ]
    training += [
        (None, None, "da"),
        (1, "123", "zz"),
        (2, "words", None),
        *training[:1] * 300,
    ]
    model = LanguageIdentifier.fit(
        plain.with_clashing_columns(corpus(training)), examples_per_side=30
    )
    assert model.families == {
        "Germanic": ("da", "nb", "sv"),
        "Slavic": ("ru",),
        "other": ("xx",),
    }
    assert len(model.machines) == 6

    rows = [
        (generate_text(lang, n), lang) for lang in SYLLABLES for n in range(100, 110)
    ]
    rows += [
        (None, "und"),
        ("", "und"),
        ("12 €! 😀", "und"),
        (f"{generate_text('ru', 0)} {generate_text('sv', 0) * 3000}", "sv"),
    ]
    docs = corpus(
        [*enumerate(text for text, _ in rows), (0, rows[0][0]), (None, rows[0][0])]
    )
    predicted = model.predict(
        plain.with_clashing_columns(docs.withColumn("lang", lit("xx")))
    )
    assert [
        row[1] for row in collect_sorted_tuples(predicted, "doc_id", "lang_pred")
    ] == ["da", "da", *(lang for _, lang in rows)]
    assert model.predict(corpus([])).count() == 0


def test_fits_on_single_language_or_empty_corpus(corpus):
    docs = corpus([(0, "some words", "en"), (1, None, "en")])
    assert collect_sorted_tuples(
        LanguageIdentifier.fit(docs).predict(docs), "lang_pred", "score"
    ) == [("en", 1.0), ("und", 0.0)]
    assert (
        collect_sorted_tuples(
            LanguageIdentifier.fit(corpus([])).predict(docs), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
