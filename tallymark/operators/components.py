"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

The first iteration merges each target into one of its sources. Later iterations merge each node into
the neighbour with the smallest hash. The graph shrinks by a constant factor per iteration, even for
long chains, and a high-degree node costs only a shuffle with map-side reduction and a splittable
join. Once the edge count is small enough, the remaining edges are processed in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.joins import splittable_join
from tallymark.operators.limits import MAX_ROWS_PER_GROUP
from tallymark.operators.rows import first_per_group
from tallymark.operators.shipping import distribute_package
from tallymark.operators.staging import stage


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's node.

    ``edges`` has the non-null columns ``source`` and ``target``. Edge direction doesn't affect the
    result, but it is cheapest when most targets have a single source. Each component is labelled with
    one of its nodes; an isolated node forms its own component.
    """
    return _replace_with_parents(
        df.withColumn("component", F.col(node_col)), "component", _find_roots(edges)
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return the root, as ``parent``, of every ``node`` that has an edge."""
    remaining = stage(
        edges.select("source", "target").where("source != target").distinct(), "edges"
    )
    parent_mappings = []
    while remaining.count() > MAX_ROWS_PER_GROUP.of(edges):
        parents = stage(
            (
                _assign_random_parents(remaining, len(parent_mappings))
                if parent_mappings
                else _assign_source_parents(remaining)
            ),
            "parents",
        )
        remaining = stage(
            _deduplicate_edges(
                _replace_with_parents(
                    _replace_with_parents(remaining, "source", parents),
                    "target",
                    parents,
                )
            ),
            "edges",
        )
        parent_mappings.append(parents)

    distribute_package(remaining.sparkSession)
    roots = stage(
        remaining.coalesce(1).mapInPandas(
            _merge_partition_components, remaining.toDF("node", "parent").schema
        ),
        "roots",
    )
    for parents in reversed(parent_mappings):
        roots = _replace_with_parents(parents, "parent", roots)
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return ordered.where(F.col("source") != F.col("target")).distinct()


def _assign_source_parents(edges: DataFrame) -> DataFrame:
    return _select_min_rank_parents(edges, F.col("source"), F.xxhash64("source"))


def _assign_random_parents(edges: DataFrame, seed: int) -> DataFrame:
    source_rank = F.xxhash64(F.lit(seed), "source")
    target_rank = F.xxhash64(F.lit(seed), "target")
    min_rank_node = F.when(source_rank <= target_rank, F.col("source")).otherwise(
        F.col("target")
    )
    return _select_min_rank_parents(
        edges, min_rank_node, F.least(source_rank, target_rank)
    )


def _select_min_rank_parents(
    edges: DataFrame, parent: Column, rank: Column
) -> DataFrame:
    """Select each node's ``parent`` from its incident edge with the lowest ``rank``."""
    candidates = edges.select(
        F.explode(F.array("source", "target")), parent, rank
    ).toDF("node", "parent", "rank")
    return first_per_group(candidates, ["node"], ["rank"]).drop("rank")


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("_moved")
    )
    joined = splittable_join(df, parent_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def _merge_partition_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pd.concat(edge_batches)
    endpoint_indices, nodes = pd.factorize(
        pd.concat([edges["source"], edges["target"]]), sort=True
    )
    sources, targets = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while (parent[sources] != parent[targets]).any():
        left, right = parent[sources], parent[targets]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pd.DataFrame({"node": nodes, "parent": nodes[parent]})
