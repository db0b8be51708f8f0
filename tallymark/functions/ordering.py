"""Sort order expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions, the ordering used by all report listings."""
    return [F.asc_nulls_last(column) for column in columns]
