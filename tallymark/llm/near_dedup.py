"""Near-duplicate document detection using MinHash with LSH banding.

Documents with identical shingle sets form one *node*. Nodes that match in a band share a *bucket*, and only those are
compared: first by signature, then on their full sets. Candidate pairs are never materialised, and buckets are never
truncated:

1. Compare every node with the first node (leader) of each of its buckets. This already connects most duplicates.
2. In buckets that still span several components, compare the nodes outside the largest component with all others.

Both passes split large candidate groups into tiles of bounded size, and a task processes one pair of tiles at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import to_binary_array, to_list_array
from tallymark.llm.signatures import MinHash
from tallymark.llm.stars import find_connected_components
from tallymark.llm.tasks import slice_batches, map_batches, with_computed_columns
from tallymark.llm.words import fingerprints
from tallymark.operators.joins import null_safe_join, splittable_join
from tallymark.operators.key_sets import broadcast_if_small
from tallymark.operators.staging import stage, stage_concurrently

# Tile size is measured in shingles. This per-document overhead also bounds the number of documents in a tile.
_DOCUMENT_WEIGHT = 1_000
_LINKS_PER_BATCH = 10_000
_ROW_KEY = ["doc_id", "text_hash"]


def find_near_duplicate_groups(
    docs_df: DataFrame, method: MinHash = MinHash(), tile_weight: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id), ``kept`` and ``text_hash`` per row.

    Text that is null or has no words matches nothing, and text is never truncated. Rows that share an id are each
    evaluated on their own text, so identical rows get identical results. A row with a null id is matched like any
    other, but is kept only if its component has no non-null id. Other columns are ignored, and empty input gives
    empty output. ``tile_weight`` affects task size, not the result.
    """
    texts = docs_df.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "n_shingles long, set_digest binary, buckets array<long>"
    sketches_df = with_computed_columns(
        texts, F.col("text"), partial(_compute_sketches, method), schema
    ).drop("text")
    rows_df = stage(
        sketches_df.withColumn("row", F.monotonically_increasing_id()), "sketches"
    )

    by_shingle_set = rows_df.where("n_shingles > 0").groupBy("set_digest", "n_shingles")
    node_id = F.min("row").alias("node")
    representative = F.min_by(F.struct(*_ROW_KEY), "row").alias("example")
    nodes_df, members_df = stage_concurrently(
        nodes=by_shingle_set.agg(
            node_id, representative, F.min("doc_id").alias("first_id")
        ),
        members=_find_shared_bucket_members(
            by_shingle_set.agg(node_id, F.first("buckets").alias("buckets"))
        ),
    )
    candidates_df = nodes_df.join(members_df, "node", "left_semi").select(
        "node", "example.*"
    )
    node_texts_df = (
        null_safe_join(texts, candidates_df, _ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    find_edges = partial(
        _links,
        stage(node_texts_df, "candidate-texts", compression="zstd"),
        method,
        tile_weight,
    )

    first_roots_df = find_connected_components(
        find_edges(_build_leader_candidate_groups(members_df))
    )
    second_roots_df = find_connected_components(
        find_edges(
            _build_bucket_candidate_groups(
                _with_component_labels(members_df, first_roots_df)
            )
        )
    )

    labelled_df = stage(
        _with_component_labels(
            nodes_df.drop("example", "n_shingles"), first_roots_df, second_roots_df
        ),
        "labelled-nodes",
    )
    components_df = labelled_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    set_components_df = splittable_join(labelled_df, components_df, ["label"]).select(
        "set_digest", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return splittable_join(rows_df, set_components_df, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_hash",
    )


def deduplicate_minhash(docs_df: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    duplicates_df = broadcast_if_small(
        find_near_duplicate_groups(docs_df, method)
        .where(~F.col("kept"))
        .select(*_ROW_KEY)
        .distinct()
    )
    join_condition = docs_df["doc_id"].eqNullSafe(duplicates_df["doc_id"]) & (
        F.xxhash64(docs_df["text"]) == duplicates_df["text_hash"]
    )
    return docs_df.join(duplicates_df, join_condition, "left_anti")


def _compute_sketches(method: MinHash, texts: pa.Array) -> dict:
    shingles, offsets = method.shingles(texts)
    band_keys = method.band_keys(method.signatures(shingles, offsets))
    row_offsets = np.arange(len(texts) + 1)
    return {
        "n_shingles": np.diff(offsets),
        "set_digest": to_binary_array(
            fingerprints(to_binary_array(shingles, offsets)), row_offsets
        ),
        "buckets": to_list_array(band_keys.reshape(-1), row_offsets * method.bands),
    }


def _find_shared_bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``weight`` and the bucket's ``leader`` for buckets with more than one node."""
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members_df = nodes_df.select(F.explode("buckets").alias("bucket"), "node", weight)
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return splittable_join(members_df, buckets_df.where("size > 1"), ["bucket"])


def _with_component_labels(df: DataFrame, *root_mappings: DataFrame) -> DataFrame:
    """Add a component ``label`` by resolving ``node`` through each node-to-root mapping in order."""
    df = df.withColumn("label", F.col("node"))
    for roots_df in root_mappings:
        joined_df = splittable_join(
            df, roots_df.withColumnRenamed("node", "label"), ["label"], "left"
        )
        df = joined_df.withColumn("label", F.coalesce("root", "label")).drop("root")
    return df


def _build_leader_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Build one candidate group per leader, listing each member once regardless of how many bands they share."""
    is_active = (F.col("node") == F.col("leader")).alias("is_active")
    candidates_df = members_df.select(
        F.col("leader").alias("party"),
        "node",
        F.col("node").alias("label"),
        "weight",
        is_active,
    )
    return candidates_df.distinct()


def _build_bucket_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Build one candidate group per bucket that spans several components. Two-node buckets were already compared."""
    members_df = members_df.where("size > 2")
    components_df = members_df.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets_df = components_df.groupBy("bucket").agg(
        F.max(F.struct("weight", "label")).alias("largest"), F.count("*").alias("n")
    )
    candidates_df = splittable_join(members_df, buckets_df.where("n > 1"), ["bucket"])
    is_active = (F.col("label") != F.col("largest.label")).alias("is_active")
    return candidates_df.select(
        F.col("bucket").alias("party"), "node", "label", "weight", is_active
    )


def _links(
    texts: DataFrame, method: MinHash, tile_weight: int, seats: DataFrame
) -> DataFrame:
    """Find edges between labels by comparing each active node in ``seats`` with the rest of its candidate group."""
    tile_pairs_df = _build_comparison_tiles(stage(seats, "seats"), tile_weight)
    candidates_df = splittable_join(tile_pairs_df, texts, ["node"]).drop("node")
    sorted_df = candidates_df.repartition("meeting").sortWithinPartitions(
        "meeting", F.desc("is_host")
    )
    return map_batches(
        sorted_df, partial(_verify_candidate_pairs, method), "left long, right long"
    )


def _build_comparison_tiles(seats: DataFrame, tile_weight: int) -> DataFrame:
    """Hash each group's active and passive nodes into tiles, and pair every active tile with each later tile."""

    def count_tiles(condition: Column) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / tile_weight), F.lit(1)
        )

    is_active = F.col("is_active")
    active_tiles = F.col("active_tiles")
    passive_tiles = F.col("passive_tiles")
    tile_counts_df = seats.groupBy("party").agg(
        count_tiles(is_active).alias("active_tiles"),
        count_tiles(~is_active).alias("passive_tiles"),
    )
    node_hash = F.xxhash64("node")
    tiled_df = splittable_join(seats, tile_counts_df, ["party"]).withColumn(
        "tile",
        F.when(is_active, F.pmod(node_hash, active_tiles)).otherwise(
            active_tiles + F.pmod(node_hash, passive_tiles)
        ),
    )
    max_other_tile = (
        F.when(is_active, active_tiles + passive_tiles).otherwise(active_tiles) - 1
    )
    paired_df = tiled_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), max_other_tile))
    ).where("other != tile")
    pair_key = F.concat_ws(
        "/", "party", F.least("tile", "other"), F.greatest("tile", "other")
    )
    return paired_df.select(
        pair_key.alias("meeting"),
        (F.col("tile") < F.col("other")).alias("is_host"),
        "node",
        "label",
    )


def _verify_candidate_pairs(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def iter_candidates() -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = method.shingles(batch["text"])
            columns = (
                batch[name].to_pylist() for name in ("meeting", "is_host", "label")
            )
            yield from zip(
                *columns,
                np.split(shingles, offsets[1:-1]),
                method.signatures(shingles, offsets),
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_pair_rows in groupby(iter_candidates(), itemgetter(0)):
            _, in_first_tile, labels, shingle_sets, signatures = zip(*tile_pair_rows)
            yield from method.links(
                np.array(labels),
                list(shingle_sets),
                np.array(signatures),
                sum(in_first_tile),
            )

    for edges in batched(iter_edges(), _LINKS_PER_BATCH):
        yield dict(zip(("left", "right"), zip(*edges)))
