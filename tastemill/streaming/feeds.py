"""Restartable streaming sources over landing folders of Parquet, JSON or text files.

A job's checkpoint is stored under its output path to keep the two in sync. Spark replays the last
batch after a crash, so each batch is an idempotent, labelled commit that is skipped on replay.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from tastemill.errors import JobError
from tastemill.functions.hashing import hash_bucket
from tastemill.sources.filesystem import required_input
from tastemill.sources.landing import generate_unique_line_separator
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.store import VersionedStore
from tastemill.sources.story_files import parse_page_lines, write_pages
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.text_files import TextFiles, write_lines

FILE_FORMATS = ("parquet", "json", "text")


@dataclass(frozen=True)
class Feed:
    """A streaming file source with its read and trigger options.

    Without a trigger ``interval`` such as ``"1 minute"``, a job processes the available files and
    returns. With one, it runs until stopped. ``line_end`` is the line separator (default: LF, CRLF or CR).
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    file_format: str = "parquet"
    line_end: str | None = None

    def read(self, table_name: str) -> DataFrame:
        """Return a streaming DataFrame of ``table_name`` rows.

        The text format supports only raw line tables. In JSON files, malformed search pages are passed
        through to be quarantined; other tables have no quarantine, so a malformed line fails the stream.
        """
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )

        def read_text_stream() -> DataFrame:
            return reader.schema("line string").text(self.path, lineSep=self.line_end)

        with required_input(self.path):
            if self.file_format == "parquet":
                return reader.schema(SCHEMAS[table_name]).parquet(self.path)
            if self.file_format == "json" and table_name == "story_pages":
                return parse_page_lines(read_text_stream())
            if self.file_format == "json":
                return reader.schema(SCHEMAS[table_name]).json(
                    self.path, mode="FAILFAST"
                )
            if self.file_format == "text" and table_name.endswith("_lines"):
                return read_text_stream().select("_metadata.file_name", "line")
        raise JobError(f"{table_name} cannot be read from {self.file_format} files")

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing folder in the feed's file format."""
        if self.file_format == "text":
            write_lines(df, TextFiles(self.path, self.line_end or "\n"), append=True)
        elif self.file_format == "json":
            write_pages(df, self.path, append=True)
        else:
            df.write.mode("append").parquet(self.path)

    def run(self, writer: DataStreamWriter, output_path: str) -> None:
        """Run a streaming query from the checkpoint in ``output_path`` and wait for it to terminate."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output_path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def commit_batches(
        self,
        df: DataFrame,
        store: VersionedStore,
        commit: Callable[[str, DataFrame], None],
    ) -> None:
        """Run a stream, calling ``commit(label, batch_df)`` for each micro-batch not yet committed to ``store``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if store.has(label):
                # Force evaluation: the stream's state store is updated only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                commit(label, batch_df)

        self.run(
            df.writeStream.outputMode("update").foreachBatch(process_batch), store.path
        )


def replay(
    df: DataFrame, job: Callable[[Feed, str], DataFrame], file_format: str = "parquet"
) -> DataFrame:
    """Replay an archived table through a streaming ``job(feed, output_path)`` and return the job's final result.

    About two thirds of the rows land first and are processed in two micro-batches. The job then stops,
    the remaining rows land, and the job restarts from its checkpoint.
    """
    spark = df.sparkSession
    has_newlines = (
        file_format == "text" and not df.filter(col("line").contains("\n")).isEmpty()
    )
    line_separator = generate_unique_line_separator() if has_newlines else "\n"
    feed = Feed(
        spark,
        new_scratch_path(spark, "inbox"),
        file_format=file_format,
        line_end=line_separator,
    )
    bucket = hash_bucket(struct(*df.columns), 3)
    output_path = new_scratch_path(spark, "stream")

    feed.deliver(df.filter(bucket == 0).union(df.filter(bucket == 1)))
    feed = replace(
        feed,
        files_per_batch=max(
            math.ceil(len(spark.read.text(feed.path).inputFiles()) / 2), 1
        ),
    )
    job(feed, output_path)

    feed.deliver(df.filter(bucket == 2))
    return job(feed, output_path)
