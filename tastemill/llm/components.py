"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so no task holds a node's adjacency list, and even long chains
converge in a roughly logarithmic number of steps. Only nodes that are not yet part of a star are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import release, stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a staged two-column edge list to its ``root``, the component's minimum id."""
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("other"),
    )
    edges = oriented_edges.filter(node != neighbour)
    while True:
        reversed_edges = edges.toDF("other", "node")
        large_star_nodes = _find_branching_nodes(edges.unionByName(reversed_edges))
        if not large_star_nodes.count:
            release(large_star_nodes.rows)
            return edges.toDF("node", "root").distinct()

        edges_with_min = large_star_nodes.onto(
            reversed_edges, "node", "left", skewed=True
        )
        large_star_edges = edges_with_min.select(
            neighbour, coalesce(min_neighbour, node)
        ).toDF("node", "other")
        small_star_nodes = _find_branching_nodes(large_star_edges)
        source_node = when(neighbour > min_neighbour, neighbour).otherwise(node)
        small_star_edges = small_star_nodes.onto(
            large_star_edges, "node", "left", skewed=True
        ).select(source_node, coalesce(min_neighbour, neighbour))
        previous_edges = edges
        edges = stage(small_star_edges.toDF("node", "other"))
        release(previous_edges, large_star_nodes.rows, small_star_nodes.rows)


def _find_branching_nodes(edges: DataFrame) -> JoinSide:
    """Find nodes with multiple neighbours whose minimum (``least``) is below the node's id. A star forest has none."""
    neighbour_bounds = edges.groupBy("node").agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return JoinSide.of(
        neighbour_bounds.filter("least < greatest and least < node").drop("greatest")
    )
