"""Tests for column expressions against values computed by hand or in plain Python."""

import hashlib
import math
from collections import Counter
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from tastemill.functions.hashing import digest_number, uniform_hash
from tastemill.functions.text import pairwise_tfidf_cosine, tally, terms
from tastemill.functions.times import to_local_timestamp
from tastemill.functions.vectors import direction, is_finite
from tests.settings import changed_settings


@pytest.fixture
def evaluate(table):
    def evaluate_expression(expression, data_type, inputs):
        return [
            row[0]
            for row in table(zip(inputs), f"x {data_type}")
            .select(expression(col("x")))
            .collect()
        ]

    return evaluate_expression


def test_terms_are_lower_cased_runs_of_two_or_more_word_characters(evaluate):
    cases = {
        None: [],
        "a b ?": [],
        "Don't re-use snake_case": ["don", "re", "use", "snake_case"],
        "ÉCOLE école": ["école", "cole"],
        "42 3½ 日本語\r\nxx": ["42", "3½", "日本語", "xx"],
    }
    assert evaluate(terms, "string", cases) == list(cases.values())


def test_tally_counts_each_term(evaluate):
    term_lists = [[], ["a"], ["b", "a", "b", "c", "b"], ["z"] * 5000 + ["a"]]
    assert [
        dict(counts) for counts in evaluate(tally, "array<string>", term_lists)
    ] == list(map(Counter, term_lists))


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("aa bb cc dd ee ff", "aa bb cc dd ee gg", 5 / (5 + (1 + math.log(1.5)) ** 2)),
        ("aa aa bb", "BB, aa; aa!", 1),
        ("aa aa bb", "aa bb bb", 0.8),
        ("aa", "bb", 0),
        ("aa", "", 0),
        ("?", "", None),
        ("aa", None, None),
    ],
)
def test_pairwise_tfidf_cosine(table, first, second, expected):
    symmetric_pairs_df = table([(first, second), (second, first)], "a string, b string")
    actual = symmetric_pairs_df.select(
        pairwise_tfidf_cosine(col("a"), col("b"))
    ).collect()
    assert [row[0] for row in actual] == pytest.approx([expected] * 2)


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Australia/Lord_Howe"]
)
def test_local_timestamp_handles_dst_in_any_session_time_zone(
    spark, evaluate, session_zone
):
    time_zone = "America/New_York"
    epoch_seconds = [
        0,
        1_678_604_399,
        1_678_604_400,
        1_699_163_999,
        1_699_164_000,
        4_102_444_799,
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = evaluate(
            lambda x: to_local_timestamp(x, time_zone).cast("string"),
            "bigint",
            epoch_seconds,
        )
    assert actual == [
        f"{datetime.fromtimestamp(timestamp, ZoneInfo(time_zone)):%Y-%m-%d %H:%M:%S}"
        for timestamp in epoch_seconds
    ]


def test_digest_number_matches_hashlib_md5(evaluate):
    texts = ["12|340", "", "é"]
    expected = [int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in texts]
    assert evaluate(digest_number, "string", texts) == expected


def test_uniform_hashes_are_evenly_distributed_and_uncorrelated(spark):
    hashes_df = spark.range(20_000).select(
        uniform_hash("id", 1).alias("a"), uniform_hash("id", 2).alias("b")
    )
    min_value, max_value, mean, correlation = hashes_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 < min_value < 0.001 and 0.999 < max_value < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.03


def test_direction_is_numerically_stable_at_extreme_scales(evaluate):
    for actual in evaluate(
        direction,
        "array<double>",
        [[3 * scale, -4 * scale] for scale in (1e-300, 1.0, 1e300)],
    ):
        assert actual == pytest.approx([0.6, -0.8])


def test_is_finite(evaluate):
    vectors = [[0.0, -1e308], [1.0, None], [math.nan], [-math.inf]]
    assert evaluate(is_finite, "array<double>", vectors) == [True, False, False, False]
