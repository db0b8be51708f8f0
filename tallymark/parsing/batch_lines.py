"""Parse payment-batch lines: normalise codes and extract references from the description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import normalise_code, extract_or_null
from tallymark.operators.key_filters import drop_sparse_duplicates
from tallymark.parsing import patterns
from tallymark.sources.schemas import PAYMENT_BATCH_LINE

# Text columns unused by matching. They are excluded from its shuffles and joined back for outputs that need them.
DETAIL_COLUMNS = ("customer_name", "customer_number", "item_description")

_KEY = ("payment_batch_line_id",)


def primary_reference() -> Column:
    return F.coalesce("invoice_ref", "reservation_ref", "acquirer_reference")


def parse_status() -> Column:
    return F.when(primary_reference().isNotNull(), "PARSED").otherwise("UNRESOLVED")


def normalise(raw: DataFrame) -> DataFrame:
    """Normalise each row and extract its references, keeping duplicates and extra columns. Supports streaming."""
    return raw.withColumns(
        {
            "market_code": normalise_code("market_code"),
            "channel_type": normalise_code("channel_type"),
            **{name: F.trim(name) for name in DETAIL_COLUMNS},
            "reservation_ref": extract_or_null(
                "item_description", patterns.RESERVATION
            ),
            "invoice_ref": extract_or_null("item_description", patterns.INVOICE),
            "acquirer_reference": extract_or_null(
                "item_description", patterns.ACQUIRER
            ),
        }
    )


def parse(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse the lines, returning all parsed columns."""
    return select_parsed_columns(
        normalise(drop_sparse_duplicates(raw.drop("export_date"), _KEY))
    )


def select_parsed_columns(lines: DataFrame) -> DataFrame:
    reference_cols = ("reservation_ref", "invoice_ref", "acquirer_reference")
    return lines.select(
        *PAYMENT_BATCH_LINE.names,
        *reference_cols,
        parse_status().alias("reference_parse_status")
    )


def parse_for_matching(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse and deduplicate the lines, keeping only the columns needed for matching plus ``extra_cols``."""
    drop_cols = {"export_date", *DETAIL_COLUMNS} - set(extra_cols)
    return drop_sparse_duplicates(normalise(raw).drop(*drop_cols), _KEY)


def select_details(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the line id and the given detail columns, deduplicated."""
    return drop_sparse_duplicates(normalise(raw).select(*_KEY, *columns), _KEY)
