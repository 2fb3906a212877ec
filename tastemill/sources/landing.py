"""Write table rows as landing files so that a job can be rerun on archived records."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.story_files import write_pages
from tastemill.sources.text_files import TextFiles, write_lines


def land_lines(lines: DataFrame) -> TextFiles:
    """Write ``lines`` to scratch text files, one line per row.

    If any record contains an embedded newline, the files are rewritten with a unique line
    separator to preserve record boundaries.
    """
    spark = lines.sparkSession
    observation = Observation()
    files = TextFiles(new_scratch_path(spark, "lines"))
    write_lines(
        lines.observe(
            observation, count_if(col("line").contains("\n")).alias("n_broken")
        ),
        files,
    )
    if observation.get["n_broken"]:
        files = TextFiles(
            new_scratch_path(spark, "lines"), generate_unique_line_separator()
        )
        write_lines(lines, files)
    return files


def generate_unique_line_separator() -> str:
    """Generate a random line separator that will not collide with record contents."""
    return f"\x1e{uuid4().hex}\n"


def land_pages(pages: DataFrame) -> str:
    """Write search pages to a scratch folder as JSON Lines and return its path."""
    path = new_scratch_path(pages.sparkSession, "pages")
    write_pages(pages, path)
    return path
