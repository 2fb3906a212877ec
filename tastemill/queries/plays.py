"""Queries on play counts with string ids: validation, indexing, profiling and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.operators.dictionaries import build_dictionaries
from tastemill.operators.factors import ALSParams
from tastemill.operators.joins import JoinSide
from tastemill.operators.play_profiles import (
    compute_play_quantiles,
    compute_threshold_coverage,
)
from tastemill.operators.plays import (
    filter_complete_triplets,
    get_liked_pairs,
    get_most_liked_songs,
)
from tastemill.operators.recommendations import LIST_LENGTH
from tastemill.operators.titles import get_titles_by_id, with_titles
from tastemill.plans.deliveries import (
    extend_dictionaries,
    merge_play_totals,
    summarise_deliveries,
)
from tastemill.plans.encode import (
    encode_play_files,
    export_tuple_text,
    index_play_lines,
)
from tastemill.plans.ingest import count_plays, ingest_triplets
from tastemill.plans.recommend import recommend_from_triplets
from tastemill.queries import inputs
from tastemill.sources.landing import land_lines
from tastemill.sources.records import OK, is_csv_file
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.tables import load
from tastemill.sources.text_files import read_lines
from tastemill.streaming.feeds import replay
from tastemill.streaming.plays import (
    announce_preferences,
    count_lines_per_file,
    encode_arrivals,
)


def scan_triplet_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all valid and quarantined play-count lines with their status and, if valid, their parsed fields."""
    output = ingest_triplets(
        load(spark, sf_dir, "triplet_lines"), new_scratch_path(spark, "triplets")
    )
    valid = output.read("triplets").withColumn("status", lit(OK))
    lines = valid.unionByName(output.read("quarantine"), allowMissingColumns=True)
    return lines.select("line_id", "status", "user_id", "song_id", "plays")


def play_threshold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the TSV lines that are valid, have at least 5 plays, have at least 10 plays, or are rejected."""
    return count_plays(
        spark, land_lines(load(spark, sf_dir, "triplet_lines").filter(~is_csv_file()))
    )


def encode_triplet_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the valid TSV lines with dense user and song indexes."""
    files = land_lines(load(spark, sf_dir, "triplet_lines").filter(~is_csv_file()))
    return encode_play_files(spark, files, new_scratch_path(spark, "encoded")).read(
        "triplets"
    )


def encode_comma_subset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid CSV line twice: once with its user index and once with its song index."""
    files = land_lines(load(spark, sf_dir, "triplet_lines").filter(is_csv_file()))
    return index_play_lines(spark, files, new_scratch_path(spark, "indexed")).read(
        "lines"
    )


def export_encoded_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the indexed triplets and the song dictionary as tuple text, then read the files back."""
    output = export_tuple_text(
        load(spark, sf_dir, "triplets"), new_scratch_path(spark, "tuple-text")
    )
    triplets, mapping = (
        read_lines(spark, output.path(name)).select(lit(name).alias("output"), "line")
        for name in ("triplets", "mapping")
    )
    return triplets.union(mapping)


def id_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map user ids and song ids to separate dense indexes, assigned in id order."""
    return build_dictionaries(
        filter_complete_triplets(load(spark, sf_dir, "triplets"))
    ).stacked()


def extend_id_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each delivery's new ids to the dictionaries in order and return the final dictionaries."""
    return extend_dictionaries(
        load(spark, sf_dir, "triplets"), new_scratch_path(spark, "dictionaries")
    )


def upsert_play_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the total plays and preference per user-song pair."""
    return merge_play_totals(
        load(spark, sf_dir, "triplets"), new_scratch_path(spark, "totals")
    )


def positive_preferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user-song pairs whose total plays reach the preference threshold."""
    return get_liked_pairs(load(spark, sf_dir, "triplets"))


def play_count_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pairs, users and songs retained at each possible play threshold."""
    return compute_threshold_coverage(load(spark, sf_dir, "triplets"))


def top_songs_by_fans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most liked songs with titles, as the fallback for cold-start users."""
    top_songs = JoinSide.of(
        get_most_liked_songs(load(spark, sf_dir, "triplets"), LIST_LENGTH)
    )
    songs_with_titles = with_titles(
        top_songs.rows,
        get_titles_by_id(
            top_songs.onto(inputs.tracks(spark, sf_dir), "song_id", "semi")
        ),
        "song_id",
    )
    return songs_with_titles.select(
        "rank", "song_id", "title", "n_fans", "n_listeners", "plays"
    )


def triplets_to_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the recommender end to end on play counts, returning 20 songs with titles per user who likes any song."""
    triplets = load(spark, sf_dir, "triplets")
    tracks = inputs.tracks(spark, sf_dir)
    return recommend_from_triplets(
        triplets, tracks, new_scratch_path(spark, "recommender"), ALSParams()
    ).read("lists")


def approx_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct user, song and pair counts per delivery and overall from stored sketches."""
    return summarise_deliveries(
        load(spark, sf_dir, "triplets"), new_scratch_path(spark, "sketches")
    )


def approx_play_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of total plays per pair, per user and per song."""
    return compute_play_quantiles(load(spark, sf_dir, "triplets"))


def stream_play_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain per-file line counts over a stream of play-count lines."""
    return replay(load(spark, sf_dir, "triplet_lines"), count_lines_per_file)


def stream_new_preferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each positive preference once from a stream of play counts."""
    return replay(load(spark, sf_dir, "triplets"), announce_preferences)


def stream_encode_triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode a stream of play counts, extending the dictionaries as new ids arrive."""
    return replay(load(spark, sf_dir, "triplets"), encode_arrivals)
