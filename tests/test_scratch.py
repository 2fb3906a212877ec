"""Tests for staged tables: file layout, checksums and cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, xxhash64

from tastemill.operators.partitioning import compact_partitions
from tastemill.sources.scratch import release, stage, stage_with_metrics


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_small_compacted_result_is_staged_as_one_file_without_sidecars(spark):
    staged_df = stage(
        compact_partitions(spark.range(0, 4000, 1, 40).filter("id % 100 = 0"))
    )
    table_dir = get_table_dir(staged_df)
    assert staged_df.count() == 40 and [
        file.suffix for file in table_dir.iterdir()
    ] == [".parquet"]
    release(staged_df)
    assert not table_dir.exists()


def test_metrics_are_collected_for_empty_compacted_table(spark):
    staged_df, metrics = stage_with_metrics(
        compact_partitions(spark.range(100).filter("id * id = 2")), count=count("*")
    )
    assert staged_df.count() == metrics["count"] == 0


def test_corrupt_parquet_page_fails_checksum(spark):
    staged_df = stage(spark.range(0, 5000, 1, 1).select(xxhash64("id").alias("noise")))
    (file,) = get_table_dir(staged_df).iterdir()
    content = bytearray(file.read_bytes())
    # Simulate corruption by flipping one bit in the data page.
    content[pq.read_metadata(file).row_group(0).column(0).data_page_offset + 1000] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        staged_df.collect()
