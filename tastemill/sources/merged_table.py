"""A persisted table with one row per key and exactly-once batch upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.store import VersionedStore, Version


class UpsertTable:
    """A plain Parquet table that supports upserts without a full rewrite for every batch.

    ``combine`` reduces rows of the table's ``schema`` to one per key, and must be associative and
    commutative (e.g. sum, min, latest-wins). Each batch is compacted with the most recent segments
    following the carry pattern of a binary counter: after n batches the table has at most
    log2(n) + 1 segments, and no row has been rewritten more than log2(n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.store = VersionedStore(spark, path)
        self._schema = schema
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        segments = self._parts(len(self.store.versions))
        df = self.store.union("rows", self._schema, segments)
        return self._combine(df) if len(segments) > 1 else df

    def merge(
        self,
        label: str,
        changes: DataFrame,
        metadata: dict | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Upsert ``changes``, skipping the batch if ``label`` is already committed.

        The same commit stores ``metadata`` (as ``batch.json``) and ``side_tables``, such as the quarantine table.
        """
        if self.store.has(label):
            return
        with self.store.commit(label) as version:
            parent_number = _get_parent_version(version.number)
            to_compact = [
                segment
                for segment in self._parts(version.number - 1)
                if segment.number > parent_number
            ]
            if to_compact:
                changes = changes.unionByName(
                    self.store.union("rows", self._schema, to_compact)
                )
            version.write_all(rows=self._combine(changes), **side_tables)
            if metadata is not None:
                version.write_note("batch", metadata)

    def _parts(self, version_number: int) -> list[Version]:
        """Return the versions that together cover the first ``version_number`` batches exactly once."""
        segments = []
        while version_number:
            segments.append(self.store.versions[version_number - 1])
            version_number = _get_parent_version(version_number)
        return segments


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function for counter tables that groups by ``keys`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return sum_by_key


def _get_parent_version(version_number: int) -> int:
    """Return the last batch not compacted into this version: ``version_number`` with its lowest set bit cleared."""
    return version_number & (version_number - 1)
