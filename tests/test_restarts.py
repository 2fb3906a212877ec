"""Tests that restarted jobs produce the same output as uninterrupted runs without repeating completed work."""

import json
from datetime import datetime
from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tastemill.errors import ConflictError, JobError
from tastemill.operators.stories import validate_pages
from tastemill.plans.deliveries import (
    extend_dictionaries,
    merge_play_totals,
    summarise_deliveries,
)
from tastemill.plans.encode import encode_play_files
from tastemill.plans.stories import merge_pages
from tastemill.sources.store import VersionedStore
from tastemill.sources.story_files import read_pages
from tastemill.sources.tables import SCHEMAS
from tests.built_tables import build_page_body
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_at

PREFERENCES = np.random.default_rng(0).integers(0, 2, (12, 8))


@pytest.fixture
def triplets(table):
    second_delivery = [("m", "x", 1, 2), ("a", "y", 5, 2), (None, "z", 1, 2)]
    return table(
        [("m", "x", 2, 1), *second_delivery, ("a", "y", -4, 3), ("b", "x", 0, 3)],
        SCHEMAS["triplets"],
    )


@pytest.fixture
def ratings(table):
    rows = ((*pair, preference) for pair, preference in np.ndenumerate(PREFERENCES))
    return table(rows, "user_idx bigint, song_idx bigint, preference int")


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a method and records the last positional argument of each call."""

    def spy_on(target, method_name):
        recorded_args = []
        original_method = getattr(target, method_name)
        monkeypatch.setattr(
            target,
            method_name,
            lambda *args: recorded_args.append(args[-1]) or original_method(*args),
        )
        return recorded_args

    return spy_on


def test_restarted_encoding_publishes_one_complete_output(spark, tmp_path):
    (tmp_path / "plays.tsv").write_text("b\tx\t1\na\ty\t2\nbad\n")
    encode = partial(
        encode_play_files, spark, f"{tmp_path}/plays.tsv", f"{tmp_path}/output"
    )
    with stopped_at("output"):
        encode()
    encode()
    (output,) = VersionedStore(spark, f"{tmp_path}/output").versions
    assert collect_sorted_tuples(output.read("triplets")) == [
        (0, "a", "y", 2, 1),
        (1, "b", "x", 1, 0),
    ]
    assert (
        collect_sorted_tuples(output.read("users")),
        collect_sorted_tuples(output.read("songs")),
    ) == ([("a", 0), ("b", 1)], [("x", 0), ("y", 1)])


def test_play_totals_merge_each_delivery_exactly_once(spark, triplets, tmp_path):
    with stopped_at("delivery-2"):
        merge_play_totals(triplets, tmp_path)
    assert collect_sorted_tuples(merge_play_totals(triplets.limit(0), tmp_path)) == [
        ("m", "x", 2, 0, 1, 1)
    ]
    merge_play_totals(triplets.filter("delivery = 3"), tmp_path)
    for _ in range(2):
        totals = collect_sorted_tuples(merge_play_totals(triplets, tmp_path))
        assert totals == [
            ("a", "y", 1, 0, 2, 3),
            ("b", "x", 0, 0, 3, 3),
            ("m", "x", 3, 1, 1, 2),
        ]
    quarantine_df = VersionedStore(spark, tmp_path).union(
        "quarantine", f"{SCHEMAS['triplets']}, status string"
    )
    assert collect_sorted_tuples(quarantine_df) == [(None, "z", 1, 2, "no_user")]


def test_rows_with_null_delivery_are_rejected(table, tmp_path):
    with pytest.raises(JobError, match="no delivery number"):
        merge_play_totals(
            table([("a", "x", 1, 1), ("a", "x", 1, None)], SCHEMAS["triplets"]),
            tmp_path,
        )


@pytest.mark.parametrize(
    "job", [merge_play_totals, extend_dictionaries, summarise_deliveries]
)
def test_late_rows_for_committed_delivery_are_rejected(table, tmp_path, job):
    job(table([("a", "x", 1, 1)], SCHEMAS["triplets"]), tmp_path)
    with pytest.raises(ConflictError, match="late rows"):
        job(
            table([("a", "x", 1, 1), ("late", "x", 1, 1)], SCHEMAS["triplets"]),
            tmp_path,
        )


def test_dictionary_indexes_are_stable_across_restarts(triplets, tmp_path):
    with stopped_at("delivery-3"):
        extend_dictionaries(triplets, tmp_path)
    for _ in range(2):
        entries_df = extend_dictionaries(triplets, tmp_path)
        assert collect_sorted_tuples(entries_df, "raw_id", "idx") == [
            ("a", 1),
            ("b", 2),
            ("m", 0),
            ("x", 0),
            ("y", 1),
        ]


def test_overall_estimates_use_stored_sketches(triplets, tmp_path):
    summarise_deliveries(triplets.filter("delivery < 3"), tmp_path)
    estimates_df = summarise_deliveries(triplets.filter("delivery > 1"), tmp_path)
    assert collect_sorted_tuples(estimates_df) == [
        ("1", 1, 1, 1, 1),
        ("2", 2, 2, 2, 2),
        ("3", 2, 2, 2, 2),
        ("all", 5, 3, 2, 3),
    ]


def test_merge_pages_is_idempotent_and_keeps_latest_fetched_version(table, tmp_path):
    def make_page(page_id, day, title):
        return (
            page_id,
            1,
            1,
            datetime(2023, 1, day),
            build_page_body([{"objectID": "s", "title": title}]),
        )

    pages_df = table(
        [
            make_page(1, 1, "first"),
            make_page(2, 9, None),
            make_page(3, 5, "landed late"),
        ],
        SCHEMAS["story_pages"],
    )
    with stopped_at("through-page-2"):
        merge_pages(pages_df, tmp_path)
    for _ in range(2):
        assert collect_sorted_tuples(
            merge_pages(pages_df, tmp_path), "title", "page_id", "n_hits"
        ) == [(None, 2, 3)]


def test_out_of_order_pages_are_merged_and_invalid_lines_quarantined(spark, tmp_path):
    def make_page_json(page_id):
        return json.dumps(
            {"page_id": page_id, "body": build_page_body([{"objectID": str(page_id)}])}
        )

    (tmp_path / "pages").mkdir()
    for file_index, lines in enumerate(
        [[make_page_json(5), "not JSON"], [make_page_json(2), '{"no": "page"}', ""], []]
    ):
        (tmp_path / "pages" / f"{file_index}.json").write_text("\n".join(lines))
        stories_df = merge_pages(
            read_pages(spark, f"{tmp_path}/pages"), f"{tmp_path}/stories"
        )
    assert collect_sorted_tuples(stories_df, "object_id", "n_hits") == [
        ("2", 1),
        ("5", 1),
    ]
    quarantine_df = VersionedStore(spark, f"{tmp_path}/stories").union(
        "quarantine", "body string, status string"
    )
    assert collect_sorted_tuples(quarantine_df) == [
        ("not JSON", "not_a_page"),
        ('{"no": "page"}', "not_a_page"),
    ]


def test_body_with_injected_closing_brackets_is_invalid_json(table):
    valid_body = '{"hits":[{"objectID":"1"}]}'
    suffixes = [
        " ",
        '],"x":[1',
        '],"closed":true} junk',
        ',{"nbHits":"end"}]}',
        f",{valid_body}",
        '],"x":[{}',
    ]
    pages_df = table(
        [
            (page_id, 1, 1, None, valid_body + suffix)
            for page_id, suffix in enumerate(suffixes)
        ],
        SCHEMAS["story_pages"],
    )
    assert [
        status
        for _, status in collect_sorted_tuples(
            validate_pages(pages_df), "page_id", "status"
        )
    ] == ["ok"] + ["bad_json"] * 5
