"""SparkSession factory with the recommended settings for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults.

    Results do not depend on these settings, so callers can also run the jobs in their own session.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("tastemill")
        .config(map=merged_settings)
        .getOrCreate()
    )
