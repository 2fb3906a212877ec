"""Tests for every catalogue query on the sample tables, against DuckDB or a brute-force implementation."""

import pytest

from tastemill.queries.catalogue import QUERIES
from tests.query_checks import running_queries


@pytest.fixture(scope="module")
def results(spark, data_root, request):
    with running_queries(spark, str(data_root / "sf0.01"), request) as query_results:
        yield query_results


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_sample_tables(results, name):
    results.assert_right(name)
