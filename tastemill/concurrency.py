"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def concurrent_map(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int
) -> Iterator[Any]:
    """Yield ``func(item)`` in input order, running up to ``at_once`` calls concurrently.

    Worker threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all ``actions`` concurrently and return their results in input order."""
    return list(concurrent_map(spark, lambda action: action(), actions, len(actions)))
