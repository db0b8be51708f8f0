"""Gapless row numbers and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.joins import null_safe_join
from tallymark.operators.limits import MAX_ROWS_PER_GROUP
from tallymark.operators.rows import ordered_window
from tallymark.operators.staging import stage


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group. Null is a valid group key.

    A window sorts a whole group in one task, so it is used only for groups of up to ``MAX_ROWS_PER_GROUP``
    rows; larger groups are range-partitioned. ``df`` is read more than once and should be staged.
    """
    hot_keys = HotKeys.with_more_rows(df, group_cols, MAX_ROWS_PER_GROUP.of(df))
    numbered = hot_keys.ordinary(df).withColumn(
        output_col,
        F.row_number().over(ordered_window(group_cols, order_by)).cast("bigint"),
    )
    return (
        numbered.unionByName(
            _with_range_partitioned_row_number(
                hot_keys.hot(df), group_cols, order_by, output_col
            )
        )
        if hot_keys
        else numbered
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of the non-null ``amount_col``. Otherwise behaves like ``with_row_number``."""

    def running_sum(*partition_cols: str) -> Column:
        return F.sum(amount_col).over(
            ordered_window(partition_cols, order_by).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )

    hot_keys = HotKeys.with_more_rows(df, group_cols, MAX_ROWS_PER_GROUP.of(df))
    summed = hot_keys.ordinary(df).withColumn(output_col, running_sum(*group_cols))
    if not hot_keys:
        return summed
    partitioned = _stage_sorted_partitions(hot_keys.hot(df), group_cols, order_by)
    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        F.sum(amount_col).alias("_own")
    )
    offset = F.sum("_own").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col("_own")
    offsets = partition_totals.select(*group_cols, "_slice", offset.alias("_shift"))
    with_offsets = null_safe_join(
        partitioned.withColumn(output_col, running_sum(*group_cols, "_slice")),
        offsets,
        [*group_cols, "_slice"],
    )
    return summed.unionByName(
        with_offsets.select(
            *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
        )
    )


def _stage_sorted_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    positions = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # Staging pins the sampled range bounds, so that all readers see the same partitions.
    return stage(sorted_df.withColumns(positions), "sorted-slices")


def _with_range_partitioned_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Range-partition and sort the rows, then offset their positions by the group's row count in earlier partitions."""
    partitioned = _stage_sorted_partitions(df, group_cols, order_by)
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = stage(
        partition_stats.select(
            *group_cols, "_slice", (running_count - F.col("_last")).alias("_shift")
        ),
        "slice-shifts",
    )
    with_offsets = null_safe_join(partitioned, offsets, [*group_cols, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )
