"""Tests for data transfer and memory usage in sums, merges, term counting and encoding."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from tastemill.kernels.terms import hashed_counts
from tastemill.operators.dictionaries import build_dictionaries
from tastemill.operators.joins import HOT_SHARE
from tastemill.operators.reductions import sum_over_tasks
from tastemill.plans.deliveries import merge_play_totals
from tastemill.sources.tables import SCHEMAS
from tests.counters import moved

TRIPLETS = [(f"u{i // 2}", f"s{i % 701}", 1, 1) for i in range(4000)]


def test_driver_receives_one_large_sum_regardless_of_task_count(spark):
    model = np.random.default_rng(1).random((10, 10_000))

    def run_sum():
        total = sum_over_tasks(
            spark.range(0, 8, 1, 8),
            lambda _, model: [model],
            model.shape,
            model,
            tasks=8,
        )
        assert np.allclose(total, 8 * model)

    assert moved(spark, "resultSize", run_sum) < 1.5 * model.nbytes


def test_merge_shuffles_input_once(spark, table, tmp_path):
    triplets = table(TRIPLETS, SCHEMAS["triplets"])
    assert moved(
        spark, "shuffleRecordsWritten", lambda: merge_play_totals(triplets, tmp_path)
    ) < 1.1 * len(TRIPLETS)


def test_term_counting_peak_memory_is_below_batch_size():
    documents = pa.array(
        [
            [f"w{(doc_idx + position) % 7}" for position in range(1000)]
            for doc_idx in range(2000)
        ]
    )
    tracemalloc.start()
    try:
        counts = hashed_counts(documents, 50, ["w0"])
        assert tracemalloc.get_traced_memory()[1] < documents.nbytes
    finally:
        tracemalloc.stop()
    first_seven = hashed_counts(documents[:7], 50, ["w0"]).to_dense()
    assert np.array_equal(counts.to_dense(), first_seven[np.arange(2000) % 7])


def test_encoding_colocates_rows_by_user(table, like_a_cluster):
    triplets = table(TRIPLETS, SCHEMAS["triplets"]).coalesce(1)
    encoded = build_dictionaries(triplets).encode(triplets)
    assert encoded.columns == [
        "song_id",
        "user_id",
        "plays",
        "delivery",
        "user_idx",
        "song_idx",
    ]
    # Only the few users flagged as hot keys are salted, so their two rows may land in different partitions.
    assert (
        encoded.select("user_id", spark_partition_id()).distinct().count()
        <= len(TRIPLETS) / 2 + 1 / HOT_SHARE
    )
