"""Pairing lines with receipts that lie within the date window of the line's channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.joins import Join, splittable_join
from tallymark.sources.rules import Rules

_WINDOWS_PER_BLOCK = 8


def join_within_window(
    lines: DataFrame,
    receipts: DataFrame,
    keys: Sequence[str],
    rules: Rules,
    join: Join = splittable_join,
) -> DataFrame:
    """Apply ``join_within_days`` with the date window of each line's channel. Lines without a rule are dropped."""
    return join_within_days(
        lines,
        receipts,
        keys,
        rules.date_window(),
        max([0, *rules.date_windows.values()]),
        join,
    )


def join_within_days(
    lines: DataFrame,
    receipts: DataFrame,
    keys: Sequence[str],
    days: Column,
    max_days: int,
    join: Join = splittable_join,
) -> DataFrame:
    """Join on ``keys`` where ``transaction_date`` and ``receipt_date`` are at most ``days`` apart.

    Dates are binned and the bin is added to the join key, so a line is compared with a few weeks of
    receipts instead of the full history. Only lines near a bin boundary are replicated to two bins.
    The result includes the absolute ``day_gap``.
    """

    def to_date_bin(day: Column) -> Column:
        return F.floor(day / (_WINDOWS_PER_BLOCK * (max_days + 1)))

    day = F.unix_date("transaction_date")
    window = F.col("_window")
    binned_lines = lines.withColumn("_window", days).where(window >= 0)
    binned_lines = binned_lines.withColumn(
        "_block",
        F.explode(F.sequence(to_date_bin(day - window), to_date_bin(day + window))),
    )
    binned_receipts = receipts.withColumn(
        "_block", to_date_bin(F.unix_date("receipt_date"))
    )

    pairs = join(binned_lines, binned_receipts, [*keys, "_block"])
    pairs = pairs.withColumn(
        "day_gap", F.abs(F.datediff("receipt_date", "transaction_date"))
    )
    return pairs.where(F.col("day_gap") <= window).drop("_window", "_block")


def with_receipt_days(
    lines: DataFrame, receipts: DataFrame, keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Return one row per line and distinct ``receipt_date`` in its window that has receipts with the same key."""
    return join_within_window(
        lines, receipts.select(*keys, "receipt_date").distinct(), keys, rules
    )
