"""Fixtures providing small corpora for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tastemill.llm.corpus import SCHEMAS
from tastemill.operators import joins


@pytest.fixture(scope="session")
def corpus(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts (IDs start at 0) or tuples of leading columns."""

    def build(rows: Iterable[str | tuple | None]) -> DataFrame:
        records = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return table(
            [(*row, None, None, None)[:5] for row in records], SCHEMAS["documents"]
        )

    return build


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir: str) -> Callable[[str], list[dict]]:
    """Return a function that reads a sample table into a list of rows."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def without_broadcasts(like_a_cluster: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcasting so that every join uses the strategy for large inputs."""
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", -1)
