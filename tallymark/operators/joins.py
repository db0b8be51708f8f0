"""Skew-tolerant equi-joins that let Spark split hot keys across tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.limits import MAX_PAIRS_PER_KEY, MAX_PAIRS_PER_TASK
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_JOIN_SLOT = "_join_slot"


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    scatter_nulls_by: str | None = None,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a hot key only when neither of the join's shuffles is shared. An aggregation on the
    same keys directly before or after the join would share a shuffle and silently disable skew
    handling. Adding a hash of the keys to the condition gives the join its own partitioning.

    Rows with a null key never match. ``scatter_nulls_by`` names a column of ``left`` used to salt
    those rows in an outer join, so that null doesn't become a hot key itself.
    """
    left_keys = [f"_left_{key}" for key in keys]
    right_keys = [f"_right_{key}" for key in keys]
    left_hash = F.xxhash64(*left_keys)
    if scatter_nulls_by:
        has_null = F.expr(" OR ".join(f"`{key}` IS NULL" for key in left_keys))
        left_hash = F.when(has_null, F.xxhash64(scatter_nulls_by)).otherwise(left_hash)
    # Keeping the hash in the join condition rather than in a column adds no bytes to the shuffled rows.
    keys_match = F.expr(
        " AND ".join(
            f"`{left_key}` = `{right_key}`"
            for left_key, right_key in zip(left_keys, right_keys)
        )
    )
    left = left.selectExpr(
        *(f"`{key}` AS `{left_key}`" for key, left_key in zip(keys, left_keys)), "*"
    ).drop(*keys)
    joined = left.join(
        right.withColumnsRenamed(dict(zip(keys, right_keys))),
        (left_hash == F.xxhash64(*right_keys)) & keys_match,
        how,
    )
    if how != "inner" and not how.startswith("left"):
        joined = joined.withColumns(
            {
                left_key: F.coalesce(left_key, right_key)
                for left_key, right_key in zip(left_keys, right_keys)
            }
        )
    return joined.drop(*right_keys).withColumnsRenamed(dict(zip(left_keys, keys)))


def sparse_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left ``splittable_join``, shuffling only the ``left`` rows that pass a Bloom filter.

    Use when few rows of ``left`` have a match. Both sides are read twice and should be staged.
    """
    key_filter = KeyFilter.of(right, keys)
    joined = splittable_join(key_filter.possible(left), right, keys, how)
    return (
        union_all([joined, key_filter.excluded(left)])
        if how in ("left", "left_anti")
        else joined
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``splittable_join`` with a merge hint, so that neither side is broadcast.

    Spark estimates the size of exploded rows from their source files, so it can mistake a huge side for a small one.
    """
    return splittable_join(left, right.hint("merge"), keys)


def spreading_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join that balances its *output* across tasks, for results that need every pair of a key.

    Spark splits tasks by input size, so it misses keys with few rows but very many pairs. Pairs are counted first,
    and keys with more than ``MAX_PAIRS_PER_KEY`` are salted on both sides: each row gets one salt for its own side
    and is replicated for every salt of the other. Both sides are read twice.
    """
    max_pairs = max(MAX_PAIRS_PER_KEY.of(left), 1)
    left, right = (
        side.dropna(subset=list(keys)).withColumn(_JOIN_SLOT, F.xxhash64(*keys))
        for side in (left, right)
    )
    tagged_keys = left.select(
        _JOIN_SLOT, F.lit(1.0).alias("left"), F.lit(0.0).alias("right")
    )
    tagged_keys = tagged_keys.union(right.select(_JOIN_SLOT, F.lit(0.0), F.lit(1.0)))
    counts = tagged_keys.groupBy(_JOIN_SLOT).agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )
    hot_key_counts = stage(
        counts.where(F.col("left") * F.col("right") > max_pairs), "large-keys"
    )
    if not (
        pair_count := hot_key_counts.agg(F.sum(F.col("left") * F.col("right"))).first()[
            0
        ]
    ):
        return left.join(right, [_JOIN_SLOT, *keys]).drop(_JOIN_SLOT)

    def salt_count(side: str, other_side: str) -> Column:
        return F.ceil(
            F.col(side)
            / F.greatest(F.lit(math.sqrt(max_pairs)), max_pairs / F.col(other_side))
        ).alias(f"_{side}_parts")

    salt_counts = hot_key_counts.select(
        _JOIN_SLOT, salt_count("left", "right"), salt_count("right", "left")
    )
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, math.ceil(pair_count / MAX_PAIRS_PER_TASK.of(left))
    )
    salted_key = [_JOIN_SLOT, "_left_part", "_right_part"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = df.join(salt_counts, _JOIN_SLOT, "left").fillna(
            1, ["_left_parts", "_right_parts"]
        )
        salted = with_counts.withColumn(
            f"_{side}_part", F.pmod(F.xxhash64(*df.columns), F.col(f"_{side}_parts"))
        )
        replicated = salted.withColumn(
            f"_{other_side}_part",
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_parts") - 1)),
        )
        # An explicit partition count stops AQE from coalescing these small partitions.
        return replicated.drop("_left_parts", "_right_parts").repartition(
            num_partitions, *salted_key, *keys
        )

    return (
        salt_and_replicate(left, "left", "right")
        .join(
            salt_and_replicate(right, "right", "left").hint("merge"),
            [*salted_key, *keys],
        )
        .drop(*salted_key)
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left`` rows with a match in ``right``. Spark can't split the right side, so it is deduplicated first."""
    return splittable_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left`` rows with no match in ``right``, the complement of ``semi_join``."""
    return splittable_join(left, right.select(*keys).distinct(), keys, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Spark shuffles such a join by derived keys, so it is splittable."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
