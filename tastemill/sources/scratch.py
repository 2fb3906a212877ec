"""Materialize intermediate results in shared scratch storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemill.errors import JobError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Staged tables need no _SUCCESS or .crc files: they are read only after the write returns, and Parquet pages have
# their own checksums. On a mounted filesystem each file spawns a subprocess unless Hadoop's native library is loaded.
_NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_scratch_folder_lock = threading.Lock()
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unset; they fall back to a temporary folder that is deleted on process exit.
    """
    sc = spark.sparkContext
    with _scratch_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None)
            or checkpoint_dir
            or _get_local_fallback_folder(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_local_fallback_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise JobError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tastemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch folder."""
    return f"{get_scratch_folder(spark)}/tastemill-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving partitioning and row order."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet staging table partitioned by ``partition_columns``.

    Unlike a checkpoint, the table has accurate size statistics for join planning and supports
    column and partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.options(**_NO_SIDECAR_FILE_OPTIONS).partitionBy(
        *partition_columns
    ).parquet(path, compression="zstd")
    staged_df = (
        spark.read.schema(rows.schema)
        .option("parquet.page.verify-checksum.enabled", "true")
        .parquet(path)
    )
    _staged_folders[staged_df] = path
    return staged_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`stage`; they must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _staged_folders.pop(table, None):
            sc = table.sparkSession.sparkContext
            path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` as a staging table and delete it on exit."""
    staged_df = stage(rows)
    try:
        yield staged_df
    finally:
        release(staged_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. The source data must remain available until then."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return checkpoint(observed_df), observation.get


def stage_with_metrics(
    rows: DataFrame, *partition_columns: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return stage(observed_df, *partition_columns), observation.get


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
