"""Weighted aggregations. Each row represents ``weight`` identical rows, which are never materialised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null, total

WEIGHT_COLUMN = "weight"


def weighted_count(condition: Column | None = None) -> Column:
    """Sum the row weights in a group, optionally filtered by ``condition``."""
    return zero_if_null(
        F.sum(
            WEIGHT_COLUMN
            if condition is None
            else F.when(condition, F.col(WEIGHT_COLUMN))
        )
    )


def weighted_sum(amount: Column | str) -> Column:
    """Sum ``weight * amount`` over a group, returning null if all amounts are null."""
    return total(
        F.col(WEIGHT_COLUMN) * (F.col(amount) if isinstance(amount, str) else amount)
    )
