"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.operators.joins import splittable_join
from tallymark.operators.staging import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``left`` and ``right``.

    Roots and isolated nodes are omitted. Each step is an aggregation and a join that Spark can split, so no single
    task collects all neighbours of a high-degree node. The iteration count grows logarithmically with component size.
    """
    non_loop_edges = input_edges.where(F.col("left") != F.col("right"))
    directed_edges = non_loop_edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = stage(directed_edges.distinct(), "star-edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "star-edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return splittable_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = splittable_join(edges, _find_min_neighbours(edges), ["node"])
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or("points_down").alias("points_down")
    )
    return degrees.where("points_down AND edges > 1").isEmpty()
