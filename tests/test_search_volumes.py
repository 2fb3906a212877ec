"""Tests that searches transfer each vector a fixed number of times, regardless of the number of blocks searched."""

import time

import numpy as np
import pytest
from tastemill.operators.factors import ALSParams
from tastemill.sources.scratch import stage
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.feeds import Feed
from tastemill.streaming.plays import refresh_lists
from tests.counters import moved

NUM_ROWS = 400
DUPLICATE_PAIRS = [(key, key + 1) for key in range(0, NUM_ROWS, 2)]


def test_later_micro_batches_do_not_reread_song_vectors(spark, table, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    songs_df = stage(
        table(
            enumerate(np.random.default_rng(2).random((30, 2))), SCHEMAS["song_factors"]
        )
    )
    songs_df, input_dir = (
        songs_df.mapInArrow(count_rows, songs_df.schema),
        tmp_path / "inbox",
    )
    input_dir.mkdir()

    def measure_song_reads(*users):
        for user in users:
            (input_dir / f"{user}.txt").write_text(f"(({user}, 'u{user},s1,3'), 1)\n")
        initial_count = rows_read.value
        feed = Feed(spark, str(input_dir), files_per_batch=1, file_format="text")
        assert refresh_lists(
            feed, f"{tmp_path}/out", songs_df, ALSParams(2)
        ).count() == 20 * max(users)
        return rows_read.value - initial_count

    assert measure_song_reads(1) == measure_song_reads(2, 3) > 0
