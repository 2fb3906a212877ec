"""Tests that data transfer and memory use in training do not scale with rating count times vector dimension."""

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name
from tastemill.operators.factors import ALSParams
from tastemill.plans.recommend import recommend_from_triplets
from tastemill.sources.tables import SCHEMAS
from tests.counters import moved

PLAYS = [
    (user, (user * step) % 997, step % 5)
    for user in range(1, 500)
    for step in range(1, 11)
]
PARAM_GRID = [ALSParams(10, reg=0.1 * step, rounds=1) for step in range(1, 9)]


@pytest.fixture
def ratings(table):
    return table(PLAYS, "user_idx bigint, song_idx bigint, plays bigint")


def test_recommendations_are_not_reshuffled_after_user_id_join(
    table, tmp_path, like_a_cluster
):
    # The IDs are synthetic.
    rows = (
        (hashlib.sha1(bytes(user)).hexdigest(), f"s{song}", plays, 1)
        for user, song, plays in PLAYS[:300]
    )
    tracks_df = table(
        (("t", f"s{song}", "A") for song in range(997)),
        "track_id string, song_id string, title string",
    )
    recommendations_df = recommend_from_triplets(
        table(rows, SCHEMAS["triplets"]), tracks_df, tmp_path, PARAM_GRID[0]
    ).read("lists")
    assert recommendations_df.count() == 30 * 20
    assert (
        recommendations_df.select("user_id", input_file_name()).distinct().count() == 30
    )
