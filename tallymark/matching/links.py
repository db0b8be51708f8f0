"""The schema of a link between a batch line and its evidence, the matching receipt line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import translate
from tallymark.parsing.batch_lines import primary_reference
from tallymark.vocabulary import MatchRule

LINE_ID = "payment_batch_line_id"
RECEIPT_ID = "receipt_line_id"

EVIDENCE_COLUMNS = (
    RECEIPT_ID,
    "receipt_ref",
    "receipt_date",
    "receipt_channel",
    "receipt_status",
    "receipt_exception_type",
    "reference_resolution_method",
    "receipt_amount",
)
LINK_COLUMNS = (LINE_ID, *EVIDENCE_COLUMNS, "match_rule")
PAIR_COLUMNS = (
    LINE_ID,
    RECEIPT_ID,
    "payment_batch_id",
    "receipt_ref",
    "market_code",
    "line_total",
)

_EVIDENCE_RENAMES = {
    "transaction_date": "receipt_date",
    "channel_type": "receipt_channel",
    "transaction_status": "receipt_status",
    "gross_amount": "receipt_amount",
}


def select_evidence_columns(receipts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the evidence columns of receipt lines, renamed to avoid collisions with batch line columns."""
    return receipts.withColumnsRenamed(_EVIDENCE_RENAMES).select(
        *EVIDENCE_COLUMNS, *extra_columns
    )


def evidence() -> Column:
    """Return a receipt line's ``EVIDENCE_COLUMNS`` as a struct."""
    source_columns = {name: source for source, name in _EVIDENCE_RENAMES.items()}
    return F.struct(
        *(
            F.col(source_columns.get(name, name)).alias(name)
            for name in EVIDENCE_COLUMNS
        )
    )


def select_match_columns(linked_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project linked batch lines to the output schema for candidates and matches."""
    renames = {
        "transaction_date": "payment_batch_date",
        "channel_type": "payment_batch_channel",
    }
    matches = linked_lines.withColumnsRenamed(renames).select(
        LINE_ID,
        "payment_batch_id",
        "payment_batch_date",
        "market_code",
        "payment_batch_channel",
        primary_reference().alias("primary_reference"),
        "line_total",
        *EVIDENCE_COLUMNS,
        "match_rule",
        translate(F.col("match_rule"), MatchRule.PRIORITIES).alias("match_priority"),
        *extra_columns,
    )
    return matches.withColumnRenamed("receipt_status", "transaction_status")
