"""Tests for exactly-once processing when a streaming job crashes before or after a commit."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tastemill.errors import JobError
from tastemill.operators.factors import ALSParams
from tastemill.sources.store import VersionedStore
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.feeds import Feed
from tastemill.streaming.plays import (
    announce_preferences,
    count_lines_per_file,
    encode_arrivals,
    refresh_lists,
)
from tastemill.streaming.stories import (
    collect_stories,
    count_stories_per_day,
    follow_pages,
)
from tests.built_tables import build_page_body
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_at


@pytest.fixture(params=["before the commit", "after the commit"])
def with_a_crash(request, spark, table, tmp_path):
    """Run a job on three micro-batches, crashing in the second before Spark checkpoints its completion."""

    def run_with_crash(job, schema_name, *batches, file_format="parquet", **options):
        feed = Feed(spark, f"{tmp_path}/inbox", file_format=file_format)

        def run_batch(batch_id):
            feed.deliver(table(batches[batch_id], SCHEMAS[schema_name]))
            return job(feed, f"{tmp_path}/output", **options)

        run_batch(0)
        with stopped_at("batch-1", after_commit=request.param == "after the commit"):
            run_batch(1)
        return run_batch(2), VersionedStore(spark, f"{tmp_path}/output")

    return run_with_crash


def page(page_id, day, **hit_fields):
    return (
        page_id,
        1,
        1,
        datetime(2023, 1, day),
        build_page_body([{"objectID": "s", **hit_fields}]),
    )


def test_preference_is_emitted_once_in_batch_that_reaches_threshold(with_a_crash):
    three_plays = ("a", "x", 3, 1)
    one_play = ("b", "x", 1, 1)
    zero_plays = ("c", "x", 0, 1)
    second_batch = [
        three_plays,
        one_play,
        zero_plays,
        ("d", "x", 9, 1),
        ("b", "x", -5, 1),
    ]
    _, store = with_a_crash(
        announce_preferences,
        "triplets",
        [three_plays, one_play, zero_plays],
        second_batch,
        [three_plays, one_play, zero_plays],
    )
    emitted_users = [
        collect_sorted_tuples(version.read("announcements"), "user_id")
        for version in store.versions
    ]
    assert emitted_users == [[("a",)], [("d",)], [("b",)]]


def test_indexes_are_stable_after_crash(with_a_crash):
    batches = (
        [("m", "x", 1, 1)],
        [("a", "x", 2, 1), (None, "y", 1, 1)],
        [("m", "b", 3, 1), ("a", "b", 4, 1)],
    )
    encoded_df, _ = with_a_crash(encode_arrivals, "triplets", *batches)
    assert collect_sorted_tuples(encoded_df, "plays", "user_idx", "song_idx") == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 0, 1),
        (4, 1, 1),
    ]


def test_lines_are_counted_and_quarantined_once(with_a_crash):
    batches = (
        [(1, "f.csv", "a,x,5")],
        [(2, "f.csv", "a,x,10"), (3, "f.csv", "a,x")],
        [(4, "g.tsv", "a\tx\t1")],
    )
    counts_df, store = with_a_crash(count_lines_per_file, "triplet_lines", *batches)
    assert collect_sorted_tuples(counts_df) == [
        ("f.csv", 2, 2, 1, 1),
        ("g.tsv", 1, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        store.union("quarantine", "line_id bigint, status string")
    ) == [(3, "field_count")]


def test_late_page_does_not_overwrite_newer_story(with_a_crash):
    malformed_page = (9, 1, 1, datetime(2023, 1, 1), "{")
    batches = (
        [page(1, 1, title="old")],
        [page(2, 9, title="new, better"), malformed_page],
        [page(3, 5, title="late")],
    )
    stories_df, store = with_a_crash(collect_stories, "story_pages", *batches)
    assert collect_sorted_tuples(stories_df, "title") == [("new better",)]
    assert collect_sorted_tuples(
        store.union("quarantine", "page_id bigint, status string")
    ) == [(9, "bad_json")]


def test_story_counts_are_deduplicated_per_day(with_a_crash):
    batches = (
        [page(1, 1, created_at_i=18_000)],
        [page(2, 1, created_at_i=18_001)],
        [page(3, 1, created_at_i=17_999)],
    )
    daily_counts_df, _ = with_a_crash(count_stories_per_day, "story_pages", *batches)
    assert collect_sorted_tuples(daily_counts_df) == [
        (date(1969, 12, 31), 1, 1),
        (date(1970, 1, 1), 1, 2),
    ]


def test_json_pages_are_processed_exactly_once(with_a_crash):
    page_without_id = (None, 7, 7, None, "{}")
    batches = (
        [page(1, 1, created_at_i=5)],
        [page(2, 1, created_at_i=3), page_without_id],
        [(3, 1, 2, None, None)],
    )
    feed_stats_df, store = with_a_crash(
        follow_pages, "story_pages", *batches, file_format="json"
    )
    assert collect_sorted_tuples(feed_stats_df) == [(1, 3, 1, 2, 0, 2, 1, 3, 5)]
    assert collect_sorted_tuples(store.union("hits", "page_id bigint")) == [(1,), (2,)]
    assert collect_sorted_tuples(store.union("quarantine", "status string")) == [
        ("blank",),
        ("not_a_page",),
    ]


def test_recommendations_reflect_cumulative_plays_from_text_lines(with_a_crash, table):
    def make_play_line(user, song, plays=1):
        return None, f"(({user}, 'u,s,{plays}'), {song})"

    songs_df = table([(1, [1.0]), (2, [0.5])], SCHEMAS["song_factors"])
    one_play = make_play_line(1, 1)
    batches = (
        [one_play, make_play_line(2, 1, 9)],
        [one_play, make_play_line(3, 1, 2), (None, "bad")],
        [one_play, make_play_line(2, 2)],
    )
    job = partial(refresh_lists, songs=songs_df, setting=ALSParams(1))
    recommendations_df, _ = with_a_crash(
        job, "encoded_lines", *batches, file_format="text"
    )
    assert collect_sorted_tuples(
        recommendations_df, "user_idx", "rank", "song_idx"
    ) == [(1, 1, 2)]


def test_text_feed_rejects_structured_schema(spark, tmp_path):
    with pytest.raises(JobError, match="cannot be read"):
        Feed(spark, str(tmp_path), file_format="text").read("triplets")


def test_micro_batch_reads_few_dictionary_parts_without_counting_history(
    spark, table, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    for i in range(50):
        arrow_table = table([(f"user{i}", "song", 1, 1)], SCHEMAS["triplets"]).toArrow()
        pq.write_table(arrow_table, tmp_path / "inbox" / f"{i}.parquet")
    union_calls = []
    original_union = VersionedStore.union

    def record_union(store, name, schema, versions=None):
        union_calls.append(
            (name, len(store.versions if versions is None else versions))
        )
        return original_union(store, name, schema, versions)

    monkeypatch.setattr(VersionedStore, "union", record_union)
    monkeypatch.setattr(DataFrame, "count", None)
    encoded_df = encode_arrivals(
        Feed(spark, f"{tmp_path}/inbox", files_per_batch=1), f"{tmp_path}/output"
    )
    assert collect_sorted_tuples(encoded_df, "user_idx", "song_idx") == [
        (i, 0) for i in range(50)
    ]
    assert max(num_parts for name, num_parts in union_calls if name != "triplets") == 5
