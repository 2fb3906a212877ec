"""Storage for a corpus of posts, partitioned by category to enable partition pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from tastemill.sources.store import VersionedStore, Version, publish
from tastemill.sources.tables import SCHEMAS, read_table

_MAX_FOLDER_NAME_LENGTH = 80


def _sanitize_folder_name(category: Column) -> Column:
    """Return a filesystem-safe folder name. Collisions are harmless because rows keep the original category."""
    sanitized = regexp_replace(category, "[^a-z0-9._-]", "_").substr(
        1, _MAX_FOLDER_NAME_LENGTH
    )
    return when(sanitized != "", sanitized).otherwise("_")


def write_corpus(posts: DataFrame, path: str, mode: str = "error") -> Version:
    """Write ``posts`` partitioned by category. Each task writes its own files, so category skew is not a bottleneck."""
    with publish(posts.sparkSession, path, mode) as output:
        posts_with_folder = posts.withColumn(
            "category_folder", _sanitize_folder_name(col("category"))
        )
        posts_with_folder.write.partitionBy("category_folder").parquet(
            output.path("posts")
        )
    return output


def read_corpus(
    spark: SparkSession, path: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Read posts from a published corpus or plain Parquet files, filtered to ``categories`` if any are given."""
    store = VersionedStore(spark, path)
    if store.versions:
        posts = store.latest().read(
            "posts", f"{SCHEMAS['posts']}, category_folder string"
        )
        if categories:
            posts = posts.filter(
                col("category_folder").isin(
                    [_sanitize_folder_name(lit(name)) for name in categories]
                )
            )
        posts = posts.drop("category_folder")
    else:
        posts = read_table(spark, path, "posts")
    return posts.filter(col("category").isin(*categories)) if categories else posts
