"""Decision trees over binary features of a line.

These trees are interpretable by analysts. With only binary features, training does no sampling, so
the same rows produce the same model regardless of partitioning.
"""

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 8
MIN_LEAF_ROWS = 15

FeatureConditions = Mapping[str, Column]


def one_hot_features(column: str, values: Iterable[str]) -> dict[str, Column]:
    return {f"{column} is {value}": F.col(column) == value for value in values}


def threshold_features(
    name: str, value: Column, thresholds: Iterable[int]
) -> dict[str, Column]:
    return {f"{name} over {threshold}": value > threshold for threshold in thresholds}


def predict_leaf(
    training_df: DataFrame,
    num_classes: int,
    df: DataFrame,
    conditions: FeatureConditions,
) -> DataFrame:
    """Fit a classification tree on ``label``, an index below ``num_classes``, and add each row's ``leaf`` to ``df``."""
    labelled_df = _with_features(training_df, conditions).select(
        "features",
        F.col("label")
        .cast("double")
        .alias("label", metadata=_nominal_metadata(num_classes)),
    )
    tree = DecisionTreeClassifier(
        maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_LEAF_ROWS, leafCol="leaf"
    )
    return (
        tree.fit(labelled_df)
        .transform(_with_features(df, conditions))
        .select(*df.columns, "leaf")
    )


def predict_mean(
    training_df: DataFrame,
    df: DataFrame,
    conditions: FeatureConditions,
    output_col: str,
) -> DataFrame:
    """Fit a regression tree and add ``output_col`` to ``df``: the mean training ``label`` in each row's leaf."""
    labelled_df = _with_features(training_df, conditions).select(
        "features", F.col("label").cast("double")
    )
    tree = DecisionTreeRegressor(
        maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_LEAF_ROWS, predictionCol=output_col
    )
    return (
        tree.fit(labelled_df)
        .transform(_with_features(df, conditions))
        .select(*df.columns, output_col)
    )


def _with_features(df: DataFrame, conditions: FeatureConditions) -> DataFrame:
    """Assemble the conditions into a binary ``features`` vector, treating null as false."""
    feature_columns = [
        condition.eqNullSafe(True)
        .cast("double")
        .alias(name, metadata=_nominal_metadata(2))
        for name, condition in conditions.items()
    ]
    return VectorAssembler(inputCols=list(conditions), outputCol="features").transform(
        df.select("*", *feature_columns)
    )


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}
