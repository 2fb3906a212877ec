"""Dimensionality reduction, clustering and evaluation queries for posts, document embeddings and user factors."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, pmod, posexplode

from tastemill.operators.centres import (
    sample_initial_centres,
    group_by_label,
    with_nearest_centre,
)
from tastemill.operators.cluster_quality import (
    clustering_agreement_metrics,
    sampled_silhouettes,
    silhouette_by_label,
    squared_silhouettes,
)
from tastemill.operators.kmeans import RunningCentres, refine_labels, restarted_kmeans
from tastemill.operators.lsa import fit_latent_space
from tastemill.operators.topic_model import TopicModel
from tastemill.operators.vector_table import VectorTable, filter_valid_vectors
from tastemill.plans.cluster import (
    SEED,
    ClusterOptions,
    cluster_posts,
    compare_options,
    describe_clusters,
)
from tastemill.queries import inputs
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.store import Version
from tastemill.sources.tables import EMBEDDING_DIM, FACTOR_RANK, load, small_table
from tastemill.streaming.documents import assign_posts, learn_centres
from tastemill.streaming.feeds import replay

COMPONENTS = 20
MINIBATCHES = 10
TASTE_GROUPS = 8
RESTARTS = 5


def cluster_posts_minibatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the default job: cluster posts from four categories with mini-batch k-means on TF-IDF vectors."""
    return _run_cluster_job(
        spark, sf_dir, ClusterOptions(categories=inputs.DEFAULT_CATEGORIES)
    ).read("clusters")


def cluster_posts_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all posts with full-batch k-means on TF-IDF vectors."""
    return _run_cluster_job(spark, sf_dir, ClusterOptions(minibatch=False)).read(
        "clusters"
    )


def cluster_posts_lsa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all posts with mini-batch k-means on 20 LSA components."""
    return _run_cluster_job(spark, sf_dir, ClusterOptions(lsa=COMPONENTS)).read(
        "clusters"
    )


def cluster_posts_hashed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all posts with mini-batch k-means on IDF-weighted hashed term counts."""
    return _run_cluster_job(spark, sf_dir, ClusterOptions(hashing=True)).read(
        "clusters"
    )


def describe_post_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each cluster from the default job: size, dominant category and its share, and top 10 terms."""
    return describe_clusters(
        _run_cluster_job(
            spark, sf_dir, ClusterOptions(categories=inputs.DEFAULT_CATEGORIES)
        )
    )


def cluster_option_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the five quality metrics on all posts for each combination of hashing, IDF, LSA and mini-batching."""
    return compare_options(
        inputs.posts(spark, sf_dir), inputs.stop_words(spark, sf_dir), COMPONENTS
    )


def lsa_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each post onto 20 LSA components, returning the unit vector and its norm before normalisation."""
    table = inputs.build_tfidf_space(spark, sf_dir).table
    projected = fit_latent_space(table, COMPONENTS, SEED).project(table.rows)
    return projected.select("post_id", "raw_length", col("vector").alias("coords"))


def lsa_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the singular value and explained variance ratio for each of the 20 LSA components."""
    lsa_model = fit_latent_space(
        inputs.build_tfidf_space(spark, sf_dir).table, COMPONENTS, SEED
    )
    components = enumerate(
        zip(lsa_model.singular_values, lsa_model.variance_ratios()), 1
    )
    rows = (
        (component, *stats, lsa_model.explained_percent())
        for component, stats in components
    )
    return small_table(
        spark,
        rows,
        "component int, singular_value double, variance_ratio double, total_percent int",
    )


def lsa_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 highest-weighted terms for each category's LSA centre, projected back to term space."""
    space = inputs.build_tfidf_space(spark, sf_dir).reduced(COMPONENTS, SEED)
    category_terms = zip(
        space.categories.names, space.top_terms(space.categories.centres)
    )
    rows = (
        (category, rank, *term)
        for category, terms in category_terms
        for rank, term in enumerate(terms, 1)
    )
    return small_table(
        spark, rows, "category string, rank int, term string, weight double"
    )


def kmeans_starting_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample k well-separated posts as initial centres, where k is the number of categories.

    Each row includes the post's squared distance from the previously selected centres.
    """
    table = inputs.build_tfidf_space(spark, sf_dir).table
    k = max(table.rows.agg(count_distinct("category")).first()[0], 1)
    sampled_centres = sample_initial_centres(
        replace(table, rows=table.rows.filter(F.size("vector.indices") > 0)), k, SEED
    )
    rows = ((cluster, *centre) for cluster, centre in enumerate(sampled_centres))
    initial_centres = small_table(
        spark, rows, "cluster int, post_id bigint, squared_distance double"
    )
    return table.rows.join(initial_centres, "post_id").select(
        "cluster", "post_id", "category", "squared_distance", "vector.*"
    )


def kmeans_from_category_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means to convergence, initialised from the category centres, and return each post's cluster."""
    assignments = refine_labels(
        inputs.build_tfidf_space(spark, sf_dir).table, "category"
    )
    return assignments.select("post_id", "category", "cluster", "squared_distance")


def silhouette_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure category separation with the Euclidean silhouette score on a sample of 1,000 posts."""
    silhouettes = sampled_silhouettes(
        inputs.build_tfidf_space(spark, sf_dir).table, "category"
    )
    summary = silhouette_by_label(silhouettes, "category")
    return summary.withColumnsRenamed(
        {"size": "n_sampled", "silhouette": "category_silhouette"}
    )


def assign_nearest_centre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each embedding to the label with the nearest mean vector."""
    table = _load_embeddings(spark, sf_dir)
    labels = group_by_label(table, "label")
    assignments = with_nearest_centre(table.rows, labels.centres).withColumn(
        "cluster", labels.name_of(col("cluster"))
    )
    return assignments.select("vec_id", "label", "cluster", "squared_distance")


def cluster_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between the embeddings' nearest-centre assignments and their true labels."""
    return clustering_agreement_metrics(assign_nearest_centre(spark, sf_dir), "label")


def lloyd_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one k-means iteration from the embeddings' label means, returning one row per centre and dimension."""
    table = _load_embeddings(spark, sf_dir)
    labels = group_by_label(table, "label")
    updated_centres = RunningCentres.starting_at(labels.centres).after([table])
    return _explode_centres(spark, labels.names, updated_centres, "n_members")


def minibatch_kmeans_pass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the label means over all embeddings in ten mini-batches, returning one row per centre and dimension."""
    table = _load_embeddings(spark, sf_dir)
    labels = group_by_label(table, "label")
    batches = table.divided(pmod("vec_id", MINIBATCHES), MINIBATCHES)
    return _explode_centres(
        spark,
        labels.names,
        RunningCentres.starting_at(labels.centres).after(batches),
        "n_assigned",
    )


def silhouette_squared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure label separation with the squared Euclidean silhouette score on all embeddings."""
    summary = silhouette_by_label(
        squared_silhouettes(_load_embeddings(spark, sf_dir), "label"), "label"
    )
    return summary.withColumnsRenamed(
        {"size": "n_vectors", "silhouette": "label_silhouette"}
    )


def kmeans_best_of_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into eight taste groups from five initialisations, flagging the lowest-cost run."""
    users = load(spark, sf_dir, "user_factors").withColumnRenamed("features", "vector")
    return restarted_kmeans(
        VectorTable.of(users, "user_idx", FACTOR_RANK), TASTE_GROUPS, RESTARTS, SEED
    )


def stream_assign_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a model on the training posts, then assign each streamed post to its nearest category centre."""
    posts = inputs.posts(spark, sf_dir)
    model_path = new_scratch_path(spark, "topics")
    training_posts = posts.filter(col("corpus_set") == "train")
    TopicModel.from_categories(training_posts, inputs.stop_words(spark, sf_dir)).save(
        spark, model_path
    )
    return replay(posts, partial(assign_posts, model_path=model_path))


def stream_minibatch_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k centres incrementally on a stream of embeddings, where k is the number of labels."""
    embeddings = load(spark, sf_dir, "embeddings")
    (n_labels,) = (
        filter_valid_vectors(embeddings, "embedding", EMBEDDING_DIM)
        .agg(count_distinct("label"))
        .first()
    )
    return replay(
        embeddings,
        partial(learn_centres, k=max(n_labels, 1), width=EMBEDDING_DIM, seed=SEED),
    )


def _run_cluster_job(
    spark: SparkSession, sf_dir: str, options: ClusterOptions
) -> Version:
    posts = inputs.posts(spark, sf_dir)
    stop_words = inputs.stop_words(spark, sf_dir)
    return cluster_posts(
        posts, stop_words, options, new_scratch_path(spark, "clusters")
    )


def _load_embeddings(spark: SparkSession, sf_dir: str) -> VectorTable:
    valid_embeddings = filter_valid_vectors(
        load(spark, sf_dir, "embeddings"), "embedding", EMBEDDING_DIM
    )
    return VectorTable.of(valid_embeddings, "vec_id", EMBEDDING_DIM)


def _explode_centres(
    spark: SparkSession, names: list[int], running: RunningCentres, size: str
) -> DataFrame:
    rows = zip(names, running.centres, running.sizes)
    centres = small_table(
        spark, rows, f"cluster int, centre array<double>, {size} bigint"
    )
    return centres.select("cluster", posexplode("centre").alias("dim", "value"), size)
