"""Clustering evaluation metrics and top terms per cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    log,
    md5,
    struct,
    try_divide,
    when,
)

from tastemill.functions.hashing import digest_number
from tastemill.functions.vectors import explode_sparse
from tastemill.kernels.centres import TIE_DECIMALS
from tastemill.kernels.products import InvertedIndex
from tastemill.kernels.rows import Rows, SparseRows, rows_from_arrow
from tastemill.operators.centres import group_by_label
from tastemill.operators.features import Vocabulary
from tastemill.operators.ordering import sample_rows, top_n_per_group
from tastemill.operators.reductions import validate_model_size
from tastemill.operators.vector_table import VectorTable

SILHOUETTE_SAMPLE = 1000
TOP_TERMS = 10

# Relative tolerance: a squared distance below this fraction of the squared norms is treated as rounding error.
_ROUNDING_ERROR = 1e-13


def clustering_agreement_metrics(
    assignments: DataFrame, label: str, cluster: str = "cluster"
) -> DataFrame:
    """Return one row with the labelled row count ``n``, homogeneity, completeness, V-measure and adjusted Rand index.

    All metrics are derived from the label-by-cluster contingency table and its marginals, without generating row pairs.
    """
    contingency = (
        assignments.filter(col(label).isNotNull()).groupBy(label, cluster).count()
    )
    marginals = contingency.cube(label, cluster).agg(
        grouping_id().alias("level"), F.sum("count").alias("size")
    )
    per_cell, per_label, per_cluster, overall = range(4)
    size = col("size").cast("double")

    def sum_at_level(level: int, value: Column) -> Column:
        return coalesce(F.sum(when(col("level") == level, value)), lit(0))

    n = sum_at_level(overall, col("size"))
    n_labels = sum_at_level(per_label, lit(1))
    n_clusters = sum_at_level(per_cluster, lit(1))

    def entropy(level: int) -> Column:
        return log(n) - try_divide(sum_at_level(level, size * log(size)), n)

    def count_pairs(level: int) -> Column:
        return sum_at_level(level, size * (size - 1) / 2)

    def normalised_mutual_info(level: int, n_groups: Column) -> Column:
        mutual_info = entropy(per_label) + entropy(per_cluster) - entropy(per_cell)
        ratio = greatest(
            least(try_divide(mutual_info, entropy(level)), lit(1.0)), lit(0.0)
        )
        return when(n_groups > 1, ratio).otherwise(1.0)

    expected = try_divide(
        count_pairs(per_label) * count_pairs(per_cluster), count_pairs(overall)
    )
    ari = try_divide(
        count_pairs(per_cell) - expected,
        (count_pairs(per_label) + count_pairs(per_cluster)) / 2 - expected,
    )
    is_trivial = (n_labels == n_clusters) & ((n_labels <= 1) | (n_labels == n))
    scores = marginals.agg(
        n.alias("n"),
        normalised_mutual_info(per_label, n_labels).alias("homogeneity"),
        normalised_mutual_info(per_cluster, n_clusters).alias("completeness"),
        when(is_trivial, 1.0).otherwise(ari).alias("adjusted_rand"),
    )
    score_cols = col("homogeneity"), col("completeness")
    v_measure = coalesce(
        try_divide(2 * score_cols[0] * score_cols[1], score_cols[0] + score_cols[1]),
        lit(0.0),
    )
    return scores.select(
        "n", *score_cols, v_measure.alias("v_measure"), "adjusted_rand"
    )


def sampled_silhouettes(
    table: VectorTable, label: str, size: int = SILHOUETTE_SAMPLE
) -> DataFrame:
    """Compute the Euclidean ``silhouette`` of each row in a deterministic sample of the labelled rows.

    The sample is the ``size`` rows whose keys have the smallest MD5 digests, so the distance matrix
    is bounded regardless of table size.
    """
    validate_model_size((size, size))
    width = table.width
    labelled = table.rows.filter(col(label).isNotNull())
    key = col(table.key).cast("string")
    sampled_rows = sample_rows(
        labelled, labelled.count(), size, digest_number(key) / 2**32, md5(key)
    )
    sample = sampled_rows.select(label, "vector")

    def compute_silhouettes(sample: pa.Table) -> pa.Table:
        labels = sample[label].combine_chunks()
        group_ids = labels.dictionary_encode().indices.to_numpy()
        distances = np.sqrt(
            _pairwise_squared_distances(rows_from_arrow(sample["vector"], width))
        )
        distance_sums = distances @ np.eye(group_ids.max() + 1)[group_ids]
        return pa.table(
            {
                label: labels,
                "silhouette": _silhouettes(
                    distance_sums, np.bincount(group_ids), group_ids
                ),
            }
        )

    schema = sample.select(label, lit(None).cast("double").alias("silhouette")).schema
    return sample.groupBy(lit("sample")).applyInArrow(compute_silhouettes, schema)


def squared_silhouettes(table: VectorTable, label: str) -> DataFrame:
    """Compute the squared Euclidean ``silhouette`` of every labelled row in linear time.

    The sum of squared distances from a vector to a group equals the within-group sum of squares
    (scatter) plus the group size times the squared distance to the group's centroid.
    """
    labelled = group_by_label(table, label)
    groups = labelled.groups
    scatter = np.where(
        groups.scatter() > _ROUNDING_ERROR * groups.squared_lengths, groups.scatter(), 0
    )
    model = (labelled.names, labelled.centres, groups.sizes[:-1], scatter[:-1])
    broadcast_model = table.rows.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def silhouette_udf(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        label_names, centres, sizes, scatter = broadcast_model.value
        rows = rows_from_arrow(vectors, centres.shape[1])
        distances = rows.squared_distances(centres)
        distances[distances <= _ROUNDING_ERROR**2 * rows.squared_lengths()[:, None]] = 0
        group_ids = pc.index_in(labels, pa.array(label_names, labels.type)).to_numpy()
        return pa.array(_silhouettes(distances * sizes + scatter, sizes, group_ids))

    return table.rows.filter(col(label).isNotNull()).select(
        label, silhouette_udf(label, "vector").alias("silhouette")
    )


def silhouette_by_label(silhouettes: DataFrame, label: str) -> DataFrame:
    """Return each label's ``size`` and mean ``silhouette``, plus the ``overall_silhouette``; empty for a single label.

    Both silhouette functions limit the number of labels, so collecting the per-label rows into one array is safe.
    """
    label_stats = silhouettes.groupBy(label).agg(
        count("*").alias("size"), avg("silhouette").alias("silhouette")
    )
    overall = label_stats.agg(
        collect_list(struct(*label_stats.columns)).alias("labels"),
        (F.sum(col("size") * col("silhouette")) / F.sum("size")).alias(
            "overall_silhouette"
        ),
    )
    return overall.filter(F.size("labels") > 1).select(
        inline("labels"), "overall_silhouette"
    )


def top_terms_by_centre(
    centres: np.ndarray, vocabulary: Vocabulary, n: int = TOP_TERMS
) -> list[list[tuple[str, float]]]:
    """Return the top ``n`` (term, weight) pairs of each centroid, breaking ties by vocabulary order."""
    return [
        [
            (vocabulary.terms[index].as_py(), float(centre[index]))
            for index in np.argsort(-centre, kind="stable")[:n]
        ]
        for centre in centres
    ]


def top_terms_by_label(
    vectors: DataFrame, label: str, vocabulary: Vocabulary, n: int = TOP_TERMS
) -> DataFrame:
    """Return the ``n`` highest-weighted terms of each label's centroid. Scales to any number of labels."""
    labelled = vectors.filter(col(label).isNotNull())
    sizes = labelled.groupBy(label).agg(count("*").alias("size"))
    feature_sums = (
        labelled.select(label, explode_sparse(col("vector"), "index", "value"))
        .groupBy(label, "index")
        .agg(F.sum("value").alias("total"))
    )
    centres = feature_sums.join(sizes, label).withColumn(
        "weight", col("total") / col("size")
    )
    top_features = top_n_per_group(
        centres, label, [F.round("weight", TIE_DECIMALS).desc(), "index"], n
    )
    return vocabulary.with_terms(top_features).select(label, "rank", "term", "weight")


def _pairwise_squared_distances(rows: Rows) -> np.ndarray:
    if not isinstance(rows, SparseRows):
        return rows.squared_distances(rows.to_dense())
    squared_norm_sums = np.add.outer(rows.squared_lengths(), rows.squared_lengths())
    distances = squared_norm_sums - 2 * InvertedIndex(rows).products(rows)
    return np.where(distances > _ROUNDING_ERROR * squared_norm_sums, distances, 0)


def _silhouettes(
    distance_sums: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from each row's distance sum per group; 0 for singleton groups and undefined scores."""
    is_own_group = group_ids[:, None] == np.arange(len(sizes))
    intra_distance = distance_sums[is_own_group] / np.maximum(sizes[group_ids] - 1, 1)
    inter_distance = np.where(is_own_group, np.inf, distance_sums / sizes).min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (sizes[group_ids] > 1) & (denominator > 0) & np.isfinite(denominator)
    return np.divide(
        inter_distance - intra_distance,
        denominator,
        out=np.zeros(len(group_ids)),
        where=is_defined,
    )
