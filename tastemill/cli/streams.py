"""Streaming commands that watch a directory for new files. Each resumes from its checkpoint on restart."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tastemill.cli.commands import (
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    STOP_WORDS_ARG,
    argument,
    command,
    number,
    stop_words,
)
from tastemill.operators.factors import FactorModel, ALSParams
from tastemill.operators.topic_model import TopicModel
from tastemill.plans.cluster import SEED
from tastemill.sources.corpus import read_corpus
from tastemill.sources.store import Version
from tastemill.sources.tables import EMBEDDING_DIM
from tastemill.streaming import documents, plays, stories
from tastemill.streaming.feeds import FILE_FORMATS, Feed

_FEED = (
    argument("inbox", help="the folder in which files arrive"),
    argument("output", help="where the result and the checkpoint are kept"),
    argument(
        "--format",
        choices=FILE_FORMATS,
        help="of the arriving files; by default Parquet, unless said otherwise",
    ),
    argument(
        "--files-per-batch",
        type=number(int, 1),
        default=Feed.files_per_batch,
        metavar="N",
    ),
    argument(
        "--interval",
        help="look for files this often, such as '1 minute'; by default take what is there",
    ),
)


@command(*_FEED)
def stream_line_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain per-file counts of valid, frequently played and rejected play-count records."""
    return plays.count_lines_per_file(_build_stream_source(spark, args), args.output)


@command(*_FEED)
def stream_likings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Emit each user-song pair once, when its total play count reaches the preference threshold."""
    return plays.announce_preferences(_build_stream_source(spark, args), args.output)


@command(*_FEED)
def stream_encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode incoming triplets, extending the dictionaries incrementally."""
    return plays.encode_arrivals(_build_stream_source(spark, args), args.output)


@command(argument("model", help="a saved recommender"), *_FEED)
def stream_model_error(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track a recommender's per-song error over a stream of tuple-text lines."""
    return plays.monitor_model_error(
        _build_stream_source(spark, args),
        args.output,
        FactorModel.load(spark, args.model),
    )


@command(argument("model", help="a saved recommender"), *_FEED)
def stream_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh each listener's top unplayed songs from a stream of tuple-text files."""
    model = FactorModel.load(spark, args.model)
    params = model.setting or ALSParams(model.rank)
    return plays.refresh_lists(
        _build_stream_source(spark, args, "text"), args.output, model.songs, params
    )


@command(*_FEED)
def follow_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest all hits from a stream of JSON page files and track each feed's progress."""
    return stories.follow_pages(_build_stream_source(spark, args, "json"), args.output)


@command(*_FEED)
def stream_stories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the latest version of each story from a stream of pages."""
    return stories.collect_stories(_build_stream_source(spark, args), args.output)


@command(*_FEED)
def stream_story_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain daily counts of hits and distinct stories from a stream of pages."""
    return stories.count_stories_per_day(_build_stream_source(spark, args), args.output)


@command(*_FEED, STOP_WORDS_ARG)
def stream_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain each term's frequencies and IDF from a stream of posts."""
    return documents.track_term_statistics(
        _build_stream_source(spark, args), args.output, stop_words(spark, args)
    )


@command(
    argument("posts", help="a stored corpus, or Parquet files of posts"),
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    STOP_WORDS_ARG,
)
def fit_topics(spark: SparkSession, args: Namespace) -> Version:
    """Fit a vocabulary and category centroids on posts and save them for stream-topics."""
    model = TopicModel.from_categories(
        read_corpus(spark, args.posts), stop_words(spark, args)
    )
    return model.save(spark, args.output, args.mode)


@command(argument("model", help="what fit-topics saved"), *_FEED)
def stream_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign incoming posts to the nearest saved centroid."""
    return documents.assign_posts(
        _build_stream_source(spark, args), args.output, args.model
    )


@command(
    *_FEED,
    argument("--clusters", type=number(int, 1), required=True, metavar="K"),
    argument(
        "--width",
        type=number(int, 1),
        default=EMBEDDING_DIM,
        help="numbers per embedding",
    ),
    argument("--seed", type=number(int, 0), default=SEED),
)
def stream_centres(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update k-means centres with each micro-batch of embeddings."""
    return documents.learn_centres(
        _build_stream_source(spark, args),
        args.output,
        args.clusters,
        args.width,
        args.seed,
    )


def _build_stream_source(
    spark: SparkSession, args: Namespace, usual_format: str = "parquet"
) -> Feed:
    return Feed(
        spark,
        args.inbox,
        args.files_per_batch,
        args.interval,
        args.format or usual_format,
    )
