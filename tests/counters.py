"""Helpers for measuring task I/O in a local Spark session."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def moved(spark: SparkSession, counter_name: str, action: Callable[[], object]) -> int:
    """Run ``action`` and return the increase in an executor counter, such as ``shuffleBytesWritten``."""
    metrics_system = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    )
    counter = (
        metrics_system.getSourcesByName("executor")
        .head()
        .metricRegistry()
        .counter(counter_name)
    )
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle files currently on local disk."""
    block_ids = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllBlocks()
    )
    return {
        name for name in block_ids.mkString(" ").split() if name.startswith("shuffle_")
    }
