"""Commands that process stories, sentences and posts."""

from __future__ import annotations

from argparse import BooleanOptionalAction, Namespace
from dataclasses import fields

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
from tastemill.operators.features import MOST_FEATURES
from tastemill.operators.similarity import sentence_similarities
from tastemill.plans import cluster, stories
from tastemill.plans.cluster import ClusterOptions
from tastemill.sources.corpus import read_corpus, write_corpus
from tastemill.sources.store import Version, publish
from tastemill.sources.story_files import read_pages
from tastemill.sources.tables import read_table

_PAGES = argument("pages", help="JSON-lines files of landed search pages")


@command(_PAGES, OUTPUT_ARG)
def export_stories(spark: SparkSession, args: Namespace) -> Version:
    """Export the latest version of each story as CSV with cleaned titles; reruns overwrite the output."""
    return stories.export_stories(spark, args.pages, args.output)


@command(
    _PAGES,
    argument(
        "table", help="the stored stories, which are started if they do not exist"
    ),
)
def merge_stories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge pages that landed since the last run into the stories table."""
    return stories.merge_pages(read_pages(spark, args.pages), args.table)


@command(
    argument("pairs", help="Parquet files of pair_id, sentence_a and sentence_b"),
    OUTPUT_ARG,
    SAVE_MODE_ARG,
)
def compare_sentences(spark: SparkSession, args: Namespace) -> Version:
    """Compute a similarity score for each sentence pair."""
    with publish(spark, args.output, args.mode) as output:
        output.write(
            "similarities",
            sentence_similarities(read_table(spark, args.pairs, "sentence_pairs")),
        )
    return output


@command(
    argument("posts", help="Parquet files of post_id, category, corpus_set and body"),
    OUTPUT_ARG,
    SAVE_MODE_ARG,
)
def store_corpus(spark: SparkSession, args: Namespace) -> Version:
    """Write posts partitioned by category to enable partition pruning."""
    return write_corpus(read_table(spark, args.posts, "posts"), args.output, args.mode)


@command(
    argument(
        "posts", help="a stored corpus, or Parquet files of post_id, category and body"
    ),
    OUTPUT_ARG,
    SAVE_MODE_ARG,
    STOP_WORDS_ARG,
    argument(
        "--categories",
        nargs="+",
        default=(),
        metavar="NAME",
        help="take only these; by default all posts",
    ),
    argument(
        "--lsa",
        type=number(int, 1),
        metavar="N",
        help="reduce the vectors to N latent coordinates first",
    ),
    argument(
        "--minibatch",
        action=BooleanOptionalAction,
        default=True,
        help="mini-batch (default) or full k-means",
    ),
    argument(
        "--idf",
        action=BooleanOptionalAction,
        default=True,
        help="let rare terms weigh more (default)",
    ),
    argument(
        "--hashing",
        action=BooleanOptionalAction,
        default=False,
        help="hash buckets in place of a vocabulary",
    ),
    argument(
        "--n-features",
        type=number(int, 1, MOST_FEATURES),
        default=ClusterOptions.n_features,
        metavar="N",
    ),
    argument("--seed", type=number(int, 0), default=ClusterOptions.seed),
)
def cluster_posts(spark: SparkSession, args: Namespace) -> Version:
    """Cluster posts with k set to the number of categories, and report scores and top terms."""
    options = ClusterOptions(
        **{field.name: getattr(args, field.name) for field in fields(ClusterOptions)}
    )
    posts = read_corpus(spark, args.posts, args.categories)
    return cluster.cluster_posts(
        posts, stop_words(spark, args), options, args.output, args.mode
    )
