"""Generate song recommendations from a saved model, or end to end from raw play counts."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, xxhash64

from tastemill.concurrency import concurrent_map, run_concurrently
from tastemill.functions.vectors import l2_norm
from tastemill.operators.dictionaries import build_dictionaries
from tastemill.operators.factors import FactorModel, ALSParams
from tastemill.operators.joins import HOT_SHARE, lookup
from tastemill.operators.plays import validate_triplets, sum_plays_by_pair, preference
from tastemill.operators.ratings import INDEX_PAIR_KEY
from tastemill.operators.recommendations import (
    LIST_LENGTH,
    report_sections,
    titled_top_songs,
    top_songs,
)
from tastemill.operators.titles import get_titles_by_id, get_titles_by_index
from tastemill.operators.training import Trainer
from tastemill.plans.restarts import claim, fingerprint, finished_stage
from tastemill.sources.records import (
    accepted,
    validate_mapping_lines,
    validate_track_lines,
    get_rejected_rows,
    get_rejected_lines,
)
from tastemill.sources.scratch import release, stage, staged
from tastemill.sources.store import Version, publish, resolve_published_version
from tastemill.sources.text_files import TextSource, read_lines, write_ordered_lines


def recommend_for_listeners(
    spark: SparkSession,
    model_path: str,
    tracks: TextSource,
    mapping: TextSource,
    requests: DataFrame,
    output_path: str,
    mode: str = "error",
    n: int = LIST_LENGTH,
    with_report: bool = False,
    single_file: bool = False,
) -> Version:
    """Publish ``lists`` of the top ``n`` unplayed songs, with titles, for the users in ``requests``.

    ``requests`` holds their play history as ``user_idx``, ``song_idx`` and ``plays``. ``mapping`` is the
    encoding job's output or a song dictionary in tuple text format. Invalid input lines go to ``quarantine``.

    The optional plain-text ``report`` contains each user's play history and recommendations. Users appear
    in ascending order when the files are read in file name order, and no user is split across files.
    """
    model = FactorModel.load(spark, model_path)
    with publish(spark, output_path, mode) as output:
        track_lines = validate_track_lines(read_lines(spark, tracks))
        rejected = get_rejected_lines(track_lines)
        if encoded := resolve_published_version(spark, mapping):
            songs = encoded.read("songs")
        else:
            mapping_lines = validate_mapping_lines(read_lines(spark, mapping))
            songs, rejected = accepted(mapping_lines), rejected.unionByName(
                get_rejected_lines(mapping_lines)
            )
        titles, _ = output.write_all(
            titles=get_titles_by_index(songs, accepted(track_lines)),
            quarantine=rejected,
        )
        recommendations = output.write(
            "lists", titled_top_songs(model, requests, titles, n)
        )
        if with_report:
            lines = report_sections(requests, titles, recommendations).withColumn(
                "line", regexp_replace("line", "[\r\n]", " ")
            )
            with staged(lines) as staged_lines:
                sort_columns = ("user_idx", "section", "place")
                write_ordered_lines(
                    staged_lines,
                    output.path("report"),
                    *sort_columns,
                    single_file=single_file,
                )
    return output


def recommend_for_all_users(
    model: FactorModel,
    play_history: DataFrame,
    output_path: str,
    mode: str = "error",
    n: int = LIST_LENGTH,
    approximate: bool = False,
) -> Version:
    """Publish ``lists`` of the top ``n`` songs for every user in the model, excluding pairs in ``play_history``."""
    with publish(play_history.sparkSession, output_path, mode) as output:
        output.write("lists", top_songs(model, play_history, n, approximate))
    return output


def recommend_from_triplets(
    triplets: DataFrame,
    tracks: DataFrame,
    output_path: str,
    setting: ALSParams,
    n: int = LIST_LENGTH,
) -> Version:
    """Build ``lists`` with song titles from play counts with string IDs, for every user with a positive preference.

    Stage outputs are published to ``encoded``, ``model`` and ``lists`` under ``output_path``. A rerun
    with the same input reuses completed stages.
    """
    spark = triplets.sparkSession
    triplets_fingerprint, tracks_fingerprint = concurrent_map(
        spark, fingerprint, (triplets, tracks), at_once=2
    )
    claim(
        spark,
        output_path,
        triplets=triplets_fingerprint,
        tracks=tracks_fingerprint,
        setting=asdict(setting),
        list_length=n,
    )
    encoded = finished_stage(
        spark, f"{output_path}/encoded", partial(_run_encode_stage, triplets)
    )
    model_version = finished_stage(
        spark, f"{output_path}/model", partial(_run_train_stage, encoded, setting)
    )
    return finished_stage(
        spark,
        f"{output_path}/lists",
        partial(
            _run_recommend_stage, encoded, FactorModel.read(model_version), tracks, n
        ),
    )


def _run_encode_stage(triplets: DataFrame, output: Version) -> None:
    totals = stage(sum_plays_by_pair(triplets).drop("n_rows"))
    dictionaries = build_dictionaries(totals)
    indexed = dictionaries.encode(totals, last="song")
    ratings = indexed.select(
        *INDEX_PAIR_KEY, "plays", preference(col("plays")).alias("preference")
    )
    output.write_all(
        **dictionaries._asdict(),
        ratings=ratings,
        quarantine=get_rejected_rows(validate_triplets(triplets)),
    )
    release(totals)


def _run_train_stage(encoded: Version, setting: ALSParams, output: Version) -> None:
    trainer = Trainer(encoded.read("ratings"))
    trainer.completed(trainer.fit(setting)).write(output)


def _run_recommend_stage(
    encoded: Version, model: FactorModel, tracks: DataFrame, n: int, output: Version
) -> None:
    ratings = encoded.read("ratings")
    eligible_users = (
        ratings.filter(col("preference") == 1).select("user_idx").distinct()
    )
    songs_with_titles = encoded.read("songs").join(get_titles_by_id(tracks), "song_id")
    users, songs = run_concurrently(
        ratings.sparkSession,
        lambda: stage(
            model.users.join(eligible_users, "user_idx").join(
                encoded.read("users"), "user_idx"
            )
        ),
        lambda: stage(model.songs.join(songs_with_titles, "song_idx")),
    )
    # Song indexes are assigned in ID order, so ties are broken by the lower ID.
    recommendations = top_songs(FactorModel(users, songs, model.rank), ratings, n)
    # Each user has at most n rows, and the most frequently recommended songs have large factor norms.
    # Deriving the hot keys this way avoids materialising the recommendations just to detect skew.
    song_hashes_by_norm = songs.orderBy(l2_norm("features", model.rank).desc()).select(
        xxhash64("song_idx")
    )
    hot_keys = {
        "user_idx": [],
        "song_idx": [key for (key,) in song_hashes_by_norm.take(round(1 / HOT_SHARE))],
    }
    # Join users last to avoid shuffling their long IDs with every recommendation row.
    enriched = lookup(
        recommendations,
        "inner",
        hot_keys,
        song_idx=songs.drop("features"),
        user_idx=users.drop("features"),
    )
    output.write(
        "lists", enriched.select("user_id", "rank", "song_id", "title", "score")
    )
    release(users, songs)
