"""Look up song titles using the track catalogue and the song dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tastemill.operators.joins import lookup

# Placeholder shown in reports for a song with no matching track.
MISSING_TITLE = "None"


def mapping_pairs(mapping: DataFrame) -> DataFrame:
    """Return the distinct (``song_id``, ``song_idx``) pairs, with their occurrence counts as ``n_lines``."""
    return mapping.groupBy("song_id", "song_idx").agg(count("*").alias("n_lines"))


def get_titles_by_id(tracks: DataFrame) -> DataFrame:
    """Return one title per ``song_id``, choosing the lowest track ID and breaking ties by ascending title."""
    return _get_first_track_per_key(tracks, "song_id").drop("track_id")


def get_titles_by_index(mapping: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one title per ``song_idx``, choosing the lowest (track ID, title) across all songs mapped to it."""
    indexed_tracks = lookup(
        mapping.select("song_id", "song_idx"),
        song_id=_get_first_track_per_key(tracks, "song_id"),
    )
    return _get_first_track_per_key(indexed_tracks, "song_idx").drop("track_id")


def with_titles(
    df: DataFrame, titles: DataFrame, join_key: str = "song_idx"
) -> DataFrame:
    """Add ``title`` (``MISSING_TITLE`` if absent) and ``has_title`` without dropping or duplicating rows."""
    return lookup(df, "left", **{join_key: titles}).select(
        *df.columns,
        coalesce("title", lit(MISSING_TITLE)).alias("title"),
        col("title").isNotNull().alias("has_title"),
    )


def _get_first_track_per_key(tracks: DataFrame, key: str) -> DataFrame:
    return (
        tracks.groupBy(key)
        .agg(F.min(struct("track_id", "title")).alias("first"))
        .select(key, "first.*")
    )
