"""Streaming jobs on play counts. Each returns a snapshot of its stored result when the stream stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
)

from tastemill.kernels.centres import TIE_DECIMALS
from tastemill.operators.dictionaries import (
    ENTRY_SCHEMA,
    SIDES,
    Dictionaries,
    build_new_entries,
)
from tastemill.operators.factors import FactorModel, ALSParams
from tastemill.operators.joins import JoinSide
from tastemill.operators.plays import (
    MIN_PLAYS_FOR_LIKE,
    PAIR_KEY,
    filter_complete_triplets,
    preference,
    count_lines_by_threshold,
)
from tastemill.operators.ratings import INDEX_PAIR_KEY
from tastemill.operators.recommendations import LIST_LENGTH, top_songs
from tastemill.operators.training import FixedSongs
from tastemill.sources.merged_table import UpsertTable, make_sum_combiner
from tastemill.sources.records import (
    accepted,
    validate_encoded_lines,
    validate_triplet_lines,
    nullify_raw_if_valid,
    get_rejected_lines,
)
from tastemill.sources.scratch import release, stage_with_metrics, staged
from tastemill.sources.store import VersionedStore
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.feeds import Feed

_THRESHOLDS_SCHEMA = (
    "file_name string, n_valid bigint, n_ge_5 bigint, n_ge_10 bigint, n_rejected bigint"
)
_ERRORS_SCHEMA = (
    "song_idx bigint, n_lines bigint, n_scored bigint, squared_error double"
)
_ENCODED_SCHEMA = f"{SCHEMAS['triplets']}, user_idx bigint, song_idx bigint"
_TOTALS_SCHEMA = "user_idx bigint, song_idx bigint, plays bigint"
_RECOMMENDATIONS_SCHEMA = "user_idx bigint, batch int, songs array<struct<rank int, song_idx bigint, score double>>"
_NEW_PREFERENCES_SCHEMA = "user_id string, song_id string"


def count_lines_per_file(feed: Feed, output_path: str) -> DataFrame:
    """Maintain per-file counts of valid lines, lines meeting each play threshold, and rejected lines."""
    counts_table = UpsertTable(
        feed.spark, output_path, _THRESHOLDS_SCHEMA, make_sum_combiner("file_name")
    )

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        with staged(
            nullify_raw_if_valid(validate_triplet_lines(batch_df), "line")
        ) as validated_df:
            counts_table.merge(
                batch_label,
                count_lines_by_threshold(validated_df, "file_name"),
                quarantine=get_rejected_lines(validated_df),
            )

    feed.commit_batches(feed.read("triplet_lines"), counts_table.store, commit_batch)
    return counts_table.read()


def announce_preferences(
    feed: Feed, output_path: str, min_plays: int = MIN_PLAYS_FOR_LIKE
) -> DataFrame:
    """Emit each user-song pair once, in the batch where its total play count reaches ``min_plays``.

    Running totals and emitted pairs are held in the state store, so the cost per batch does not grow
    with history. State never expires because rows can arrive arbitrarily late.
    """
    store = VersionedStore(feed.spark, output_path)
    plays_df = filter_complete_triplets(feed.read("triplets")).filter(col("plays") >= 1)
    totals_df = plays_df.groupBy(*PAIR_KEY).agg(F.sum("plays").alias("plays"))
    # Spark 4.1 cannot open both operators' RocksDB state stores in one task. Reordering the keys forces a shuffle.
    new_preferences_df = (
        totals_df.filter(col("plays") >= min_plays)
        .select(*PAIR_KEY)
        .dropDuplicates(["song_id", "user_id"])
    )

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        with store.commit(batch_label) as version:
            version.write("announcements", batch_df)

    feed.commit_batches(new_preferences_df, store, commit_batch)
    return store.union("announcements", _NEW_PREFERENCES_SCHEMA)


def encode_arrivals(feed: Feed, output_path: str) -> DataFrame:
    """Dictionary-encode incoming triplets, committing each batch's new entries and encoded rows atomically.

    Each commit also records the next available indexes. The dictionaries are stored in O(log n) parts.
    """
    entries_table = UpsertTable(
        feed.spark, output_path, ENTRY_SCHEMA, combine=lambda df: df
    )
    store = entries_table.store

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        next_indexes = (
            store.latest().read_note("batch")
            if store.versions
            else dict.fromkeys(SIDES, 0)
        )
        existing_dicts = Dictionaries.unstacked(entries_table.read()).narrowed_to(
            batch_df
        )
        count_exprs = {side: count_if(col("side") == side) for side in SIDES}
        new_entries_df, new_counts = stage_with_metrics(
            build_new_entries(batch_df, existing_dicts, next_indexes).stacked(),
            **count_exprs,
        )
        updated_dicts = Dictionaries(
            *map(
                DataFrame.unionByName,
                existing_dicts,
                Dictionaries.unstacked(new_entries_df),
            )
        )
        metadata = {side: next_indexes[side] + new_counts[side] for side in SIDES}
        entries_table.merge(
            batch_label,
            new_entries_df,
            metadata,
            triplets=updated_dicts.encode(batch_df),
        )
        release(new_entries_df, *existing_dicts)

    feed.commit_batches(
        filter_complete_triplets(feed.read("triplets")), store, commit_batch
    )
    return store.union("triplets", _ENCODED_SCHEMA)


def refresh_lists(
    feed: Feed,
    output_path: str,
    songs: DataFrame,
    setting: ALSParams,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Maintain each user's top ``n`` unplayed songs from a stream of encoded lines, with fixed ``songs`` factors.

    Each batch is first merged into the play totals. User factors and recommendations are then recomputed
    only for the users in that batch. Users who like none of the songs get no recommendations. Values that
    depend only on the song factors are computed once and reused across batches.
    """
    totals_table = UpsertTable(
        feed.spark,
        f"{output_path}/totals",
        _TOTALS_SCHEMA,
        make_sum_combiner(*INDEX_PAIR_KEY),
    )
    recs_table = UpsertTable(
        feed.spark,
        f"{output_path}/lists",
        _RECOMMENDATIONS_SCHEMA,
        _get_latest_recommendations,
    )
    fixed_songs = FixedSongs(songs, setting)
    song_cache = {}

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        with staged(
            nullify_raw_if_valid(validate_encoded_lines(batch_df), "line")
        ) as validated_df:
            totals_table.merge(
                batch_label,
                accepted(validated_df).select(*INDEX_PAIR_KEY, "plays"),
                quarantine=get_rejected_lines(validated_df),
            )
            affected_users = JoinSide.of(
                accepted(validated_df).select("user_idx").distinct()
            )
        with staged(
            affected_users.onto(totals_table.read(), "user_idx", "semi")
        ) as user_plays_df:
            model = fixed_songs.with_listeners(
                user_plays_df.filter(preference(col("plays")) == 1)
            )
            rec_struct = struct("rank", "song_idx", "score")
            recs_by_user = top_songs(
                model, user_plays_df, n, decimals=TIE_DECIMALS, prepared=song_cache
            ).groupBy("user_idx")
            updates_df = affected_users.rows.join(
                recs_by_user.agg(collect_list(rec_struct).alias("songs")),
                "user_idx",
                "left",
            )
            recs_table.merge(
                batch_label,
                updates_df.withColumn("batch", lit(len(recs_table.store.versions))),
            )
        release(affected_users.rows, model.users)

    feed.commit_batches(feed.read("encoded_lines"), recs_table.store, commit_batch)
    return recs_table.read().select("user_idx", inline("songs"))


def monitor_model_error(feed: Feed, output_path: str, model: FactorModel) -> DataFrame:
    """Track the model's per-song RMSE against the preferences in a stream of encoded lines."""
    errors_table = UpsertTable(
        feed.spark, output_path, _ERRORS_SCHEMA, make_sum_combiner("song_idx")
    )

    def commit_batch(batch_label: str, batch_df: DataFrame) -> None:
        with staged(
            nullify_raw_if_valid(validate_encoded_lines(batch_df), "line")
        ) as validated_df:
            valid_df = accepted(validated_df)
            error = col("score") - preference(col("plays"))
            scored_df = model.narrowed_to(valid_df).score(valid_df, "left")
            metrics_df = scored_df.select(
                "song_idx",
                lit(1).alias("n_lines"),
                col("score").isNotNull().cast("int").alias("n_scored"),
                (error * error).alias("squared_error"),
            )
            errors_table.merge(
                batch_label, metrics_df, quarantine=get_rejected_lines(validated_df)
            )

    feed.commit_batches(feed.read("encoded_lines"), errors_table.store, commit_batch)
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return errors_table.read().withColumn("rmse_matched", rmse).drop("squared_error")


def _get_latest_recommendations(lists: DataFrame) -> DataFrame:
    return lists.groupBy("user_idx").agg(
        F.max("batch").alias("batch"), max_by("songs", "batch").alias("songs")
    )
