"""Commands that train the recommender and generate recommendations."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tastemill.cli.commands import (
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    TRIPLETS_ARG,
    argument,
    command,
    number,
)
from tastemill.errors import EmptyInputError
from tastemill.operators.factors import FactorModel, ALSParams
from tastemill.operators.partitioning import stage_if_large
from tastemill.operators.recommendations import LIST_LENGTH
from tastemill.plans.recommend import (
    recommend_for_all_users,
    recommend_for_listeners,
    recommend_from_triplets,
)
from tastemill.plans.train import (
    GRIDS,
    continue_training,
    read_ratings,
    train_recommender,
)
from tastemill.sources.records import accepted, validate_track_lines
from tastemill.sources.store import VersionedStore, Version
from tastemill.sources.tables import SCHEMAS, read_table, small_table
from tastemill.sources.text_files import read_lines

_RATINGS = argument(
    "ratings", help="the output of encode, or files of indexed triplets in tuple text"
)
_TRACKS = argument("tracks", help="text files of the track catalogue")
_MODEL = argument("model", help="a saved model")
_WORK_PATH = argument(
    "--work-path",
    metavar="PATH",
    help="keep finished steps here, so that a rerun skips them",
)
_TOP = argument(
    "--top",
    type=number(int, 1),
    default=LIST_LENGTH,
    help="songs per list (default: %(default)s)",
)
_FITTING = (
    argument(
        "--reg",
        type=number(float, 0),
        default=ALSParams.reg,
        help="weight of the length penalty",
    ),
    argument(
        "--rounds",
        type=number(int, 1),
        default=ALSParams.rounds,
        help="how often both sides are solved",
    ),
    argument(
        "--alpha",
        type=number(float, 0),
        default=ALSParams.alpha,
        help="added confidence in a liking",
    ),
)


def play_record(text: str) -> tuple[int, int, int]:
    """Parse ``USER:SONG:PLAYS``."""
    user_idx, song_idx, plays = map(int, text.split(":"))
    return user_idx, song_idx, plays


@command(
    _RATINGS,
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    argument(
        "--variant",
        choices=GRIDS,
        default="binary",
        help="learn from 0/1 preferences or from raw counts",
    ),
    _WORK_PATH,
)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the ratings, run a hyperparameter grid search, then evaluate and save the best model."""
    return train_recommender(
        spark, args.ratings, args.output, args.mode, args.variant, args.work_path
    )


@command(_MODEL, _RATINGS, OUTPUT_ARG, SAVE_MODE_ARG, *_FITTING, _WORK_PATH)
def warm_start(spark: SparkSession, args: Namespace) -> Version:
    """Warm-start training from a saved model's user factors and save the result as a new model."""
    base_model = FactorModel.load(spark, args.model)
    params = ALSParams(base_model.rank, args.reg, args.rounds, args.alpha)
    continue_training(
        read_ratings(spark, args.ratings),
        base_model.users,
        args.output,
        params,
        args.mode,
        args.work_path,
    )
    return VersionedStore(spark, args.output).latest()


@command(
    _MODEL,
    _TRACKS,
    argument(
        "mapping",
        help="the output of encode, or files of the song dictionary in tuple text",
    ),
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    argument(
        "--plays",
        metavar="PATH",
        help="Parquet files of user_idx, song_idx and plays of those who ask",
    ),
    argument(
        "--play",
        type=play_record,
        action="append",
        default=[],
        metavar="USER:SONG:PLAYS",
        help="one such row",
    ),
    argument(
        "--listener",
        type=int,
        action="append",
        default=[],
        metavar="USER",
        help="one who asks without plays",
    ),
    argument(
        "--everyone",
        metavar="RATINGS",
        help="all listeners of the output of encode, or of tuple-text files",
    ),
    argument("--single-file", action="store_true", help="write the report as one file"),
    _TOP,
)
def recommend(spark: SparkSession, args: Namespace) -> Version:
    """Recommend the top unplayed songs for the requested listeners, as a table and a plain-text report."""
    records = args.play + [(listener, None, None) for listener in args.listener]
    if not (records or args.plays or args.everyone):
        raise EmptyInputError(
            "nobody asks for a list; give --plays, --play, --listener or --everyone"
        )
    requests = small_table(spark, records, SCHEMAS["profile_plays"])
    if args.plays:
        requests = requests.union(read_table(spark, args.plays, "profile_plays"))
    if args.everyone:
        requests = stage_if_large(
            requests.union(read_ratings(spark, args.everyone).drop("preference"))
        )
    inputs = args.model, args.tracks, args.mapping, requests
    report_options = {"with_report": True, "single_file": args.single_file}
    return recommend_for_listeners(
        spark, *inputs, args.output, args.mode, args.top, **report_options
    )


@command(
    _MODEL,
    _RATINGS,
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    _TOP,
    argument(
        "--approximate",
        action="store_true",
        help="skip the parts of the catalogue that are unlikely to count",
    ),
)
def recommend_all(spark: SparkSession, args: Namespace) -> Version:
    """Recommend the top unrated songs for every user in a model."""
    model = FactorModel.load(spark, args.model)
    ratings = stage_if_large(read_ratings(spark, args.ratings))
    return recommend_for_all_users(
        model, ratings, args.output, args.mode, args.top, args.approximate
    )


@command(
    TRIPLETS_ARG,
    _TRACKS,
    OUTPUT_ARG,
    argument(
        "--rank",
        type=number(int, 1),
        default=ALSParams.factor_rank,
        help="numbers per vector",
    ),
    *_FITTING,
    _TOP,
)
def recommend_from_plays(spark: SparkSession, args: Namespace) -> Version:
    """Index, train and recommend in one job; reruns reuse completed stages."""
    tracks = accepted(validate_track_lines(read_lines(spark, args.tracks))).drop(
        "file_name", "line"
    )
    params = ALSParams(args.rank, args.reg, args.rounds, args.alpha)
    return recommend_from_triplets(
        read_table(spark, args.triplets, "triplets"),
        tracks,
        args.output,
        params,
        args.top,
    )
