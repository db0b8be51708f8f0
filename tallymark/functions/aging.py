"""Aging calculations. They use an explicit as-of date instead of the system clock, so reports are reproducible."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_open(column: str, as_of: date) -> Column:
    """Return the number of days from ``column`` to ``as_of``, or zero if the date is later or null."""
    return F.greatest(F.datediff(F.lit(as_of), column), F.lit(0)).cast("bigint")


def aging_bucket_sql(days: str) -> str:
    """Return the aging bucket expression as SQL for persistent views. A null age falls into the first bucket."""
    return f"""CASE WHEN {days} > 60 THEN '60+ days' WHEN {days} > 30 THEN '31-60 days'
        WHEN {days} > 7 THEN '8-30 days' ELSE '0-7 days' END"""


def aging_bucket(days: str) -> Column:
    return F.expr(aging_bucket_sql(days))
