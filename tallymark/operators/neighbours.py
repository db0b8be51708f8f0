"""Nearest-neighbour join that avoids comparing all pairs within a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.operators.joins import splittable_join
from tallymark.operators.staging import stage

BAND_WIDTH = 1000


def join_neighbours(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    left_value_col: str,
    right_value_col: str,
) -> DataFrame:
    """Join each ``left`` row to the ``right`` rows in its group with the next lower and next higher amount.

    Equal amounts are skipped. Only distinct amounts are sorted, in bands of ``BAND_WIDTH``, so a
    window partition holds at most one row per cent of a band regardless of group size. Group
    columns and amounts must be non-null, and both DataFrames are read twice.
    """
    left_values = left.select(
        *group_cols, F.col(left_value_col).alias("_value"), F.lit(None).alias("_target")
    )
    right_values = right.select(
        *group_cols,
        F.col(right_value_col).alias("_value"),
        F.col(right_value_col).alias("_target"),
    )
    values = (
        left_values.unionByName(right_values)
        .groupBy(*group_cols, "_value")
        .agg(F.max("_target").alias("_target"))
    )
    values = stage(
        values.withColumn("_band", F.floor(F.col("_value") / BAND_WIDTH)), "amounts"
    )

    band_key = [*group_cols, "_band"]
    band_bounds = values.groupBy(*band_key).agg(
        F.min("_target").alias("_lowest"), F.max("_target").alias("_highest")
    )
    across_bands = band_bounds.select(
        *band_key,
        _previous_non_null("_highest", group_cols, F.asc("_band")).alias("_below_band"),
        _previous_non_null("_lowest", group_cols, F.desc("_band")).alias("_above_band"),
    )
    within_band = values.withColumns(
        {
            "_below": _previous_non_null("_target", band_key, F.asc("_value")),
            "_above": _previous_non_null("_target", band_key, F.desc("_value")),
        }
    )
    nearest = F.array(
        F.coalesce("_below", "_below_band"), F.coalesce("_above", "_above_band")
    )
    neighbour_lookup = splittable_join(within_band, across_bands, band_key).select(
        *group_cols,
        F.col("_value").alias(left_value_col),
        F.explode(nearest).alias(right_value_col),
    )
    return splittable_join(
        left,
        splittable_join(neighbour_lookup, right, [*group_cols, right_value_col]),
        [*group_cols, left_value_col],
    )


def _previous_non_null(
    column: str, group_cols: Sequence[str], order_by: Column
) -> Column:
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(column, ignorenulls=True).over(preceding_rows)
