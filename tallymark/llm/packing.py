"""Bin packing of items into as few sequences as possible, with an optimality certificate per partition.

Items are hashed into partitions of bounded size, each packed with best-fit decreasing and checked against a lower
bound. A partition that reaches its bound is optimal and final. Partitions with an optimality gap keep their full
sequences, and the rest are reshuffled and repacked. A new packing is accepted only if it uses fewer sequences.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import lengths_to_offsets, run_offsets
from tallymark.llm.bins import best_fit_decreasing, lower_bound
from tallymark.llm.tasks import map_groups
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage

_CERTIFICATE_COLUMNS = ("partition", "sequences_in", "sequences", "lower_bound")
_PLACEMENT_COLUMNS = ("item", "sequence_id", "offset")


@dataclass(frozen=True)
class PackingResult:
    """The output of ``pack_items``. ``placed`` contains the items with their ``sequence_id`` and ``offset``.

    ``certificates`` has one row per ``exchange`` (0 is the initial packing) and ``partition``, with the input count
    ``sequences_in``, the output count ``sequences`` and the ``lower_bound``. Full-length items need no certificate.
    """

    placed: DataFrame
    certificates: DataFrame


def pack_items(
    items: DataFrame,
    capacity: int,
    partition_items: int = 50_000,
    max_exchanges: int = 4,
) -> PackingResult:
    """Pack the rows of ``items`` contiguously, by ``length``, into sequences no longer than ``capacity``.

    Repacking stops when fewer than two partitions have an optimality gap, when an exchange brings no improvement, or
    after ``max_exchanges``. Every row, including duplicates, is a separate item and keeps its other columns;
    ``sequence_id`` and ``offset`` are replaced. A null length is treated as 0, a length that is negative or exceeds
    ``capacity`` raises an error, and empty input gives empty output.
    """
    raw_length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    length = F.when(raw_length.between(0, capacity), raw_length).otherwise(
        F.raise_error(f"Lengths must be 0 to {capacity}.")
    )
    indexed_df = items.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        length.alias("length"),
        F.monotonically_increasing_id().alias("item"),
    )
    staged_df = stage(indexed_df, "items")
    short_df = staged_df.where(F.col("length") < capacity)

    pending_df = short_df.select("item", "length", F.col("item").alias("sequence_id"))
    placements = []
    certificates = []
    has_gap = F.col("sequences") > F.col("lower_bound")
    for exchange in range(max_exchanges + 1):
        packed_df = _pack_partitions(
            pending_df,
            capacity,
            math.ceil(pending_df.count() / partition_items) or 1,
            exchange,
        )
        certificates.append(
            packed_df.select(
                F.lit(exchange).alias("exchange"), *_CERTIFICATE_COLUMNS
            ).distinct()
        )
        num_gaps, num_improved = (
            certificates[-1]
            .agg(F.count_if(has_gap), F.expr("count_if(sequences < sequences_in)"))
            .first()
        )
        if num_gaps < 2 or exchange == max_exchanges or (exchange and not num_improved):
            placements.append(packed_df.select(*_PLACEMENT_COLUMNS))
            break
        needs_repack = has_gap & (F.col("room") > 0)
        placements.append(packed_df.where(~needs_repack).select(*_PLACEMENT_COLUMNS))
        pending_df = packed_df.where(needs_repack).select(*pending_df.columns)

    full_length_df = staged_df.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0)}
    )
    placed_df = short_df.join(union_all(placements), "item").unionByName(full_length_df)
    return PackingResult(
        placed_df.select("row.*", "sequence_id", "offset"), union_all(certificates)
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` into one binary value per ``sequence_id``, with its segments' ``doc_ids`` and ``offsets``."""
    segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(segments["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = (
        ids.alias("ids"),
        segments["doc_id"].alias("doc_ids"),
        segments["offset"].alias("offsets"),
    )
    return placed_df.groupBy("sequence_id").agg(*columns)


def _pack_partitions(
    pending_df: DataFrame, capacity: int, num_partitions: int, seed: int
) -> DataFrame:
    partitioned_df = pending_df.withColumn(
        "partition",
        F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(num_partitions)),
    )
    schema = ", ".join(
        f"{name} long"
        for name in (*_PLACEMENT_COLUMNS, "length", "room", *_CERTIFICATE_COLUMNS)
    )
    return stage(
        map_groups(
            partitioned_df, "partition", partial(_pack_partition, capacity), schema
        ),
        "packed",
    )


def _pack_partition(capacity: int, items: pa.Table) -> dict:
    items = items.sort_by("item")
    lengths = items["length"].to_numpy()
    _, input_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(input_bins, best_fit_decreasing(lengths, capacity), key=np.max)

    order = np.lexsort((-lengths, bins))
    item_ids = items["item"].to_numpy()[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = run_offsets(bins)
    item_offsets = lengths_to_offsets(lengths)
    certificate = (
        items["partition"][0].as_py(),
        input_bins.max() + 1,
        bins.max() + 1,
        lower_bound(lengths, capacity),
    )
    return {
        "item": item_ids,
        "sequence_id": item_ids[bin_starts[bins]],
        "offset": item_offsets[:-1] - item_offsets[bin_starts[bins]],
        "length": lengths,
        "room": capacity - np.diff(item_offsets[bin_starts])[bins],
        **{
            name: np.full(len(items), value)
            for name, value in zip(_CERTIFICATE_COLUMNS, certificate)
        },
    }
