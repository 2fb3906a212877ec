"""Serving queries for the saved model: title lookups, scoring, recommendations and quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.concurrency import run_concurrently
from tastemill.operators.factors import ALSParams
from tastemill.operators.model_quality import (
    baseline_comparison,
    hit_rates,
    input_findings,
    rmse_by_mode,
)
from tastemill.operators.ordering import with_position
from tastemill.operators.ratings import assign_split
from tastemill.operators.recommendations import (
    closest_songs,
    report_lines,
    titled_top_songs,
    top_songs,
    unplayed_songs,
)
from tastemill.operators.titles import with_titles
from tastemill.operators.training import folded_in
from tastemill.plans.ingest import ingest_mapping, ingest_tracks
from tastemill.plans.recommend import recommend_for_all_users, recommend_for_listeners
from tastemill.queries import inputs
from tastemill.sources.landing import land_lines
from tastemill.sources.scratch import new_scratch_path, stage
from tastemill.sources.store import Version
from tastemill.sources.tables import FACTOR_RANK, load
from tastemill.sources.text_files import read_lines, read_ordered_lines
from tastemill.streaming.feeds import replay
from tastemill.streaming.plays import monitor_model_error, refresh_lists

SIMILAR_SONGS = 10


def scan_track_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the track catalogue files into typed rows."""
    lines = read_lines(spark, land_lines(load(spark, sf_dir, "track_lines")))
    return ingest_tracks(lines, new_scratch_path(spark, "tracks")).read("tracks")


def scan_song_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct (song id, index) pairs in the song dictionary files."""
    lines = read_lines(spark, land_lines(load(spark, sf_dir, "mapping_lines")))
    return ingest_mapping(lines, new_scratch_path(spark, "mapping")).read("mapping")


def song_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one title for each song index that has a matching track."""
    return inputs.titles(spark, sf_dir)


def played_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join every user's play records to song titles, using a placeholder for missing titles."""
    return with_titles(
        inputs.reusable_ratings(spark, sf_dir).drop("preference"),
        inputs.titles(spark, sf_dir),
    )


def audit_model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report inconsistencies between the ratings, model, song dictionary and track catalogue."""
    loaders = (
        inputs.saved_model,
        inputs.reusable_ratings,
        inputs.mapping,
        inputs.titles,
    )
    return input_findings(*(loader(spark, sf_dir) for loader in loaders))


def score_rated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted score and error for each rating that the model can score."""
    scored = inputs.saved_model(spark, sf_dir).score(
        inputs.reusable_ratings(spark, sf_dir).drop("plays")
    )
    return scored.withColumn("error", col("score") - col("preference"))


def saved_model_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the model's RMSE on all ratings, against both binary preferences and raw play counts."""
    return rmse_by_mode(
        inputs.saved_model(spark, sf_dir), inputs.reusable_ratings(spark, sf_dir)
    )


def mean_baseline_improvement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the model's test RMSE improvement over a baseline that always predicts the mean."""
    return baseline_comparison(
        inputs.saved_model(spark, sf_dir),
        assign_split(inputs.reusable_ratings(spark, sf_dir)),
    )


def top20_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hit rate, precision and recall at 20 against the positive preferences in the test set."""
    split_ratings = stage(assign_split(inputs.ratings(spark, sf_dir)))
    return hit_rates(inputs.saved_model(spark, sf_dir), split_ratings).drop(
        "n_relevant"
    )


def unseen_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each requesting user with every song that has a title and that they have not played."""
    return unplayed_songs(
        load(spark, sf_dir, "profile_plays"),
        stage(inputs.titles(spark, sf_dir).select("song_idx")),
    )


def recommend_from_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 unplayed songs with titles per requesting user, from a model directory and text files."""
    return _recommend(spark, sf_dir, load(spark, sf_dir, "profile_plays")).read("lists")


def publish_listener_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a text report for every user with ratings, then read the lines back in order."""
    output = _recommend(
        spark, sf_dir, stage(inputs.ratings(spark, sf_dir)), with_report=True
    )
    lines = with_position(
        read_ordered_lines(spark, output.path("report")), ["place"], "position"
    )
    return lines.select((col("position") + 1).alias("position"), "line")


def recommend_from_play_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend songs with titles by ALS fold-in of each requesting user's likes, so new users are covered too."""
    requests = load(spark, sf_dir, "profile_plays")
    titles = stage(inputs.titles(spark, sf_dir))
    return titled_top_songs(
        folded_in(load(spark, sf_dir, "song_factors"), requests, ALSParams()),
        requests,
        titles,
    )


def recommendation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a text report for each requesting user: play records followed by ranked recommendations."""
    requests = load(spark, sf_dir, "profile_plays")
    titles = stage(inputs.titles(spark, sf_dir))
    recommendations = stage(
        titled_top_songs(inputs.saved_model(spark, sf_dir), requests, titles)
    )
    return report_lines(requests, titles, recommendations)


def recommend_all_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the top 20 unplayed songs for every user in the model to a table, then read it back."""
    model = inputs.saved_model(spark, sf_dir)
    ratings = inputs.reusable_ratings(spark, sf_dir)
    return recommend_for_all_users(
        model, ratings, new_scratch_path(spark, "lists")
    ).read("lists")


def approx_recommend_all_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's approximate top 20 songs, searching only the best-matching catalogue partitions."""
    return top_songs(
        inputs.saved_model(spark, sf_dir),
        inputs.reusable_ratings(spark, sf_dir),
        approximate=True,
    )


def similar_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each song's 10 nearest neighbours by cosine similarity of the song factors."""
    return closest_songs(
        load(spark, sf_dir, "song_factors"), FACTOR_RANK, SIMILAR_SONGS
    )


def stream_model_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the model's per-song RMSE over a stream of tuple-text lines."""
    job = partial(monitor_model_error, model=inputs.saved_model(spark, sf_dir))
    return replay(load(spark, sf_dir, "encoded_lines"), job)


def stream_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each user's top 20 unplayed songs over a stream of play-count text files."""
    job = partial(
        refresh_lists, songs=load(spark, sf_dir, "song_factors"), setting=ALSParams()
    )
    return replay(load(spark, sf_dir, "encoded_lines"), job, "text")


def _recommend(
    spark: SparkSession, sf_dir: str, requests: DataFrame, with_report: bool = False
) -> Version:
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "lists")
    tracks_path, mapping_path, _ = run_concurrently(
        spark,
        lambda: land_lines(load(spark, sf_dir, "track_lines")),
        lambda: land_lines(load(spark, sf_dir, "mapping_lines")),
        lambda: inputs.saved_model(spark, sf_dir).save(model_path),
    )
    return recommend_for_listeners(
        spark,
        model_path,
        tracks_path,
        mapping_path,
        requests,
        output_path,
        with_report=with_report,
    )
