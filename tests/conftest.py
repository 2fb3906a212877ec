"""Shared fixtures: a local SparkSession for all tests and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tastemill.session import build_session
from tastemill.sources.tables import small_table
from tests.settings import NO_BROADCASTS, NO_COALESCING, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing to simulate cluster-scale execution."""
    with changed_settings(spark, NO_BROADCASTS | NO_COALESCING):
        yield
