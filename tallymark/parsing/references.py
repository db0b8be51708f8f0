"""Unpivot payment references to long format: one row per record and reference kind.

In this format, matching on the same invoice, reservation or acquirer reference is a single equi-join
on ``REFERENCE_KEY``. An OR condition would leave the market as the only join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ``reference_kind`` is the column's index in this tuple.
REFERENCE_COLUMNS = ("invoice_ref", "reservation_ref", "acquirer_reference")
INVOICE, RESERVATION, ACQUIRER = range(3)

REFERENCE_KEY = ("reference", "reference_kind", "market_code")


def unpivot_references(df: DataFrame) -> DataFrame:
    """Return three rows per record, with ``reference_kind`` and a nullable ``reference``."""
    return df.select(
        "*",
        F.posexplode(F.array(*REFERENCE_COLUMNS)).alias("reference_kind", "reference"),
    )


def unpivot_valid_references(df: DataFrame) -> DataFrame:
    """Return one row per non-null reference. Records with a null market cannot match and are dropped."""
    unpivoted_df = unpivot_references(df.where(F.isnotnull("market_code")))
    return unpivoted_df.where(F.isnotnull("reference"))
