"""Exact top-k search by inner product, for any number of queries and vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import LARGEST_LONG
from tallymark.llm.block_max import NO_SCORE, BlockIndex
from tallymark.llm.tasks import schemas
from tallymark.operators.rows import top_per_group
from tallymark.operators.shipping import ship_package
from tallymark.operators.staging import stage_together


def quantised(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` for each component; null if a component is null or not finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_size: int = 16,
    shard_size: int = 8_192,
    batch_size: int = 1_024,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both frames have ``vec_id`` and ``vector``, an array of integers. A query never finds its own id, and ties go to
    the smaller id. Vectors are dealt into shards and queries into batches of about the given sizes. A task searches
    one shard for one batch, so neither side is broadcast; the sizes change the cost and not the result.

    Rows with a null id, vector or component take no part. Rows that share an id count once, with the greatest of
    their vectors. Missing dimensions are zero, and a score beyond the range of a long is clamped to it. Other
    columns are ignored, and no rows give no rows.
    """
    if min(k, block_size, shard_size, batch_size) < 1:
        raise ValueError("k and all sizes must be positive.")
    ship_package(vectors.sparkSession)
    declared, arrow_schema = schemas("query_id long, vec_id long, score long")

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(batch) or not len(shard):
            return arrow_schema.empty_table()
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(side["vector"])).as_py()
                for side in (batch, shard)
            ),
        )
        query_ids = batch["vec_id"].to_numpy()
        index = BlockIndex(
            shard["vec_id"].to_numpy(), _matrix(shard, width), block_size
        )
        ids, scores = index.search(query_ids, _matrix(batch, width), k)
        found = scores != NO_SCORE
        return pa.table(
            [np.repeat(query_ids, found.sum(axis=1)), ids[found], scores[found]],
            schema=arrow_schema,
        )

    queries, vectors = stage_together(
        queries=_usable(queries), vectors=_usable(vectors)
    )
    batches = math.ceil(queries.count() / batch_size) or 1
    shards = math.ceil(vectors.count() / shard_size) or 1
    by_batch = _dealt(queries, "batch", batches, "shard", shards).groupBy(
        "batch", "shard"
    )
    by_shard = _dealt(vectors, "shard", shards, "batch", batches).groupBy(
        "batch", "shard"
    )
    found = by_batch.cogroup(by_shard).applyInArrow(search, declared)
    best = top_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k)
    return best.select("query_id", "rank", "vec_id", "score")


def _usable(frame: DataFrame) -> DataFrame:
    complete = frame.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    vector = F.max(F.col("vector").cast("array<long>")).alias("vector")
    return complete.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(vector)


def _dealt(
    frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int
) -> DataFrame:
    """Each row in one of its ``own`` parts, once for every part of the ``other`` side."""
    placed = frame.withColumn(own, F.pmod(F.hash("vec_id"), F.lit(own_parts)))
    return placed.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
    )


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.int64)
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return np.maximum(matrix, -LARGEST_LONG)
