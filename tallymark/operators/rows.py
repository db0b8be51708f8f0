"""Basic DataFrame helpers that operate on whole rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins against it are eliminated from the plan."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``.

    Spark also applies the limit before the shuffle, so each task shuffles only one row of a hot group.
    """
    return (
        df.withColumn(
            "_rank", F.row_number().over(ordered_window(group_cols, order_by))
        )
        .where("_rank = 1")
        .drop("_rank")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the rows in the top ``n`` ranks of each group, with their dense rank in ``rank_col``. Ties share a rank."""
    return df.withColumn(
        rank_col, F.dense_rank().over(ordered_window(group_cols, order_by))
    ).where(F.col(rank_col) <= n)


def ordered_window(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Build an ordered window per group. The leading hash lets the sort separate groups without comparing strings."""
    return Window.partitionBy(F.xxhash64(*group_cols), *group_cols).orderBy(*order_by)
