"""Run catalogue queries concurrently and validate each against its reference SQL, or its expectation if it has no SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import import_module

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tastemill.queries.catalogue import QUERIES
from tests import expectations
from tests.comparing import assert_same_rows, run_sql

MAX_CONCURRENT_QUERIES = 6


@dataclass(frozen=True)
class QueryResults:
    """Results of queries running on the tables in ``folder``. A lookup blocks until that query finishes."""

    folder: str
    running: dict[str, Future]

    def __getitem__(self, name: str) -> pa.Table:
        return self.running[name].result()

    def assert_right(self, name: str) -> None:
        sql = get_query_sql(name)
        if sql:
            assert_same_rows(self[name], run_sql(sql, self.folder))
        else:
            getattr(expectations, name)(self[name].to_pandas(), self.folder)


def get_query_sql(name: str) -> str | None:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


@contextmanager
def running_queries(
    spark: SparkSession, folder: str, request: pytest.FixtureRequest
) -> Iterator[QueryResults]:
    """Submit the query given by the ``name`` parameter of each selected test in the requesting module."""
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        try:
            yield QueryResults(
                folder, {name: pool.submit(run_query, name) for name in query_names}
            )
        finally:
            pool.shutdown(cancel_futures=True)
