"""Small-file I/O on any filesystem that Spark supports: HDFS, an object store or local disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tastemill.errors import MissingInputError


class Folder:
    """A folder of small text files. Supports creating files but never overwrites or deletes them."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create(self, name: str, text: str = "") -> None:
        """Write a new UTF-8 file, creating the folder if needed."""
        with closing(
            self._files.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()


@contextmanager
def required_input(path: str) -> Iterator[None]:
    """Re-raise Spark's ``PATH_NOT_FOUND`` error as a :class:`MissingInputError` for ``path``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"there is no input at {path}") from error
        raise
