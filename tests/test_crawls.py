"""Tests for detecting stories that crawls miss at page boundaries, using synthetic pages."""

import json

from tastemill.operators import crawls
from tastemill.operators.stories import validate_pages
from tests.comparing import collect_sorted_tuples


def test_only_incomplete_crawls_are_joined_to_stories_on_hot_timestamp(
    table, monkeypatch, like_a_cluster
):
    same_second_stories = {f"s{i}": 100 for i in range(50)}
    incomplete_stories = {
        story_id: created_at
        for story_id, created_at in same_second_stories.items()
        if story_id != "s7"
    }
    crawled_pages = [
        *[same_second_stories] * 20,
        incomplete_stories,
        incomplete_stories | {"s7": 101},
        {"": 100},
        {"older": 99},
    ]
    hits = (
        [
            {"objectID": story_id, "created_at_i": created_at}
            for story_id, created_at in page.items()
        ]
        for page in crawled_pages
    )
    rows = [
        (i, 1, i, json.dumps({"hits": page_hits})) for i, page_hits in enumerate(hits)
    ]
    pages_df = table(
        rows + rows[-4:], "page_id bigint, feed_id bigint, crawl_id bigint, body string"
    )

    dimension_dfs, original_lookup = [], crawls.lookup
    monkeypatch.setattr(
        crawls,
        "lookup",
        lambda facts, moment: dimension_dfs.append(moment)
        or original_lookup(facts, moment=moment),
    )
    missed_df = crawls.find_missed_stories(validate_pages(pages_df))
    assert collect_sorted_tuples(missed_df) == [
        (20, "s7", 100),
        *((22, story_id, 100) for story_id in sorted(same_second_stories)),
    ]
    assert collect_sorted_tuples(dimension_dfs[-1], "crawl_id") == [(20,), (21,), (22,)]
