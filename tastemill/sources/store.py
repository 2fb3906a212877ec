"""Versioned job outputs with atomic commits.

A job writes all its tables to a new folder and then creates an empty commit marker::

    <path>/000000002.output.5f1c9a7e/users/part-*.parquet
    <path>/_finished/000000002.output.5f1c9a7e

Readers see only folders that have a marker. An interrupted job therefore leaves the previous version
readable, and a restarted job can tell which labelled steps are committed. Nothing is renamed or
deleted, which also suits object stores. Each path supports only one writer at a time.

External tools can find the current version's folder by taking the greatest name in ``<path>/_finished/``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.concurrency import run_concurrently
from tastemill.errors import ConflictError, MissingInputError, OutputExistsError
from tastemill.sources.filesystem import Folder
from tastemill.sources.tables import small_table

SAVE_MODES = ("error", "overwrite")

_VERSION_NAME_PATTERN = re.compile(r"[0-9]{9}\..+\.[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A single version of a store: a folder of tables and small JSON metadata files."""

    spark: SparkSession
    root: str
    name: str
    _schemas: dict[str, StructType] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def number(self) -> int:
        """The version's 1-based sequence number in its store."""
        return int(self.name.partition(".")[0])

    @property
    def label(self) -> str:
        """The name of the step that wrote the version."""
        return self.name.partition(".")[2].rpartition(".")[0]

    @property
    def folder(self) -> str:
        """The path of the version's folder."""
        return f"{self.root}/{self.name}"

    def path(self, table_name: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.folder}/{table_name}"

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(table_name), compression="zstd")
        self._schemas[table_name] = df.schema
        return self.read(table_name)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently and return DataFrames backed by the written files."""
        return run_concurrently(
            self.spark, *(partial(self.write, *item) for item in tables.items())
        )

    def read(self, table_name: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table from this version."""
        schema = schema or self._schemas.get(table_name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table_name))

    def write_note(self, name: str, metadata: dict) -> None:
        """Write ``metadata``, such as metrics or settings, to a JSON file alongside the tables."""
        Folder(self.spark, self.folder).create(
            f"{name}.json", json.dumps(metadata, indent=2, ensure_ascii=False)
        )

    def read_note(self, name: str) -> dict:
        """Read the metadata written by :meth:`write_note`."""
        return json.loads(Folder(self.spark, self.folder).read(f"{name}.json"))


class VersionedStore:
    """The committed versions under a path, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_finished")
        self.versions = [
            Version(spark, self.path, name) for name in self._markers.names()
        ]
        if any(
            version.number != expected_number
            for expected_number, version in enumerate(self.versions, 1)
        ):
            raise ConflictError(
                f"the versions at {self.path} are not consecutive; did two jobs write at once?"
            )

    def latest(self) -> Version:
        """Return the latest version, or raise :class:`MissingInputError` if there is none."""
        if not self.versions:
            raise MissingInputError(f"there is no finished output at {self.path}")
        return self.versions[-1]

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in reversed(self.versions))

    @contextmanager
    def commit(self, label: str) -> Iterator[Version]:
        """Yield the next version for writing and commit it if the block exits without an error."""
        version = Version(
            self.spark,
            self.path,
            f"{len(self.versions) + 1:09d}.{label}.{uuid4().hex[:8]}",
        )
        yield version
        self._markers.create(version.name)
        self.versions.append(version)

    def union(
        self, table_name: str, schema: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read the union of ``table_name`` across ``versions`` (all by default) as one append-only table."""
        paths = [
            version.path(table_name)
            for version in (self.versions if versions is None else versions)
        ]
        if not paths:
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def resolve_published_version(spark: SparkSession, path: object) -> Version | None:
    """Resolve a store root to its latest version, or a committed version's folder to that version; else ``None``."""
    if not isinstance(path, str | PathLike):
        return None
    root, _, name = str(path).rstrip("/").rpartition("/")
    if _VERSION_NAME_PATTERN.fullmatch(name):
        return next(
            (
                version
                for version in VersionedStore(spark, root or ".").versions
                if version.name == name
            ),
            None,
        )
    return next(reversed(VersionedStore(spark, path).versions), None)


def publish(
    spark: SparkSession, path: str, mode: str = "error"
) -> AbstractContextManager[Version]:
    """Return a context manager that commits a job's output as a new version.

    Mode ``error`` raises if the path contains a committed output or any other data. With ``overwrite``,
    the new version atomically supersedes the previous one on commit.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"the save mode must be one of {SAVE_MODES}, not {mode!r}")
    store = VersionedStore(spark, path)
    if store.versions and mode == "error":
        raise OutputExistsError(
            f"{path} already holds an output; use mode 'overwrite' to replace it"
        )
    names = Folder(spark, store.path).names()
    unexpected_names = [
        name
        for name in names
        if name[0] not in "._" and not _VERSION_NAME_PATTERN.fullmatch(name)
    ]
    if unexpected_names and mode == "error":
        raise OutputExistsError(
            f"{path} holds other data, such as {unexpected_names[0]}; choose a new or empty folder"
        )
    return store.commit("output")
