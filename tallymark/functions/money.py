"""Exact decimal types, aggregations and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if all are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if all are null."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def sum_where(condition: Column, amount: str) -> Column:
    """Sum the amounts of rows matching ``condition``, returning zero if none match."""
    return sum_or_zero(F.when(condition, F.col(amount)))


def formatted(amount: Column | str) -> Column:
    """Format an amount for display, e.g. ``-1,204.50``. Null is formatted as zero."""
    return F.format_number(zero_if_null(amount), 2)


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimals. Integer arithmetic keeps half-up rounding exact."""
    return (
        F.call_function("div", numerator * 20000 + denominator, denominator * 2) / 100
    )
