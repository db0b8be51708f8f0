"""Parse the gateway feed, which maps the tokens on online receipts to reservations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import normalise_code
from tallymark.operators.rows import union_all

TOKEN_KEY = ("gateway_token", "market_code")


def filter_valid_entries(mapping: DataFrame) -> DataFrame:
    """Normalise the market code and drop entries with a null token, market or reservation."""
    return mapping.withColumn("market_code", normalise_code("market_code")).dropna(
        subset=[*TOKEN_KEY, "merchant_reference"]
    )


def get_token_mappings(mapping: DataFrame) -> DataFrame:
    """Return distinct token-to-reservation mappings. A token with conflicting entries keeps all its reservations."""
    return (
        filter_valid_entries(mapping)
        .select(*TOKEN_KEY, "merchant_reference")
        .distinct()
    )


def get_first_export_dates(mapping: DataFrame) -> DataFrame:
    """Return the earliest export date for each token and ``reservation_ref``."""
    entries = filter_valid_entries(mapping).withColumnRenamed(
        "merchant_reference", "reservation_ref"
    )
    return entries.groupBy(*TOKEN_KEY, "reservation_ref").agg(
        F.min("export_date").alias("mapping_export_date")
    )


def get_token_mapping_history(mapping: DataFrame) -> DataFrame:
    """Return the token mappings with their ``mapping_export_date``.

    Each token also gets a placeholder row with no reservation, valid ``until`` its first export date.
    """
    dated_mappings = get_first_export_dates(mapping.dropna(subset="export_date"))
    placeholders = dated_mappings.groupBy(*TOKEN_KEY).agg(
        F.min("mapping_export_date").alias("until")
    )
    return union_all(
        [
            dated_mappings.withColumnRenamed("reservation_ref", "merchant_reference"),
            placeholders,
        ]
    )


def get_mapped_reservations(mapping: DataFrame) -> DataFrame:
    """Return the market and ``reservation_ref`` of every entry, with or without a token."""
    return mapping.select(normalise_code("market_code"), "merchant_reference").toDF(
        "market_code", "reservation_ref"
    )
