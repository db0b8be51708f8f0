"""Audit trail that traces every match back to its raw source records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import extract_or_null
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.joins import splittable_join
from tallymark.operators.key_filters import drop_sparse_duplicates
from tallymark.parsing import gateway, patterns
from tallymark.reports.notes import get_latest_notes
from tallymark.sources.tables import Exports
from tallymark.vocabulary import MatchRule

_MATCH_COLUMNS = (
    LINE_ID,
    RECEIPT_ID,
    "payment_batch_id",
    "receipt_ref",
    "invoice_ref",
    "reservation_ref",
    "match_rule",
    "match_status",
    "receipt_exception_type",
)


def build_audit_trail(
    distinct_links: DataFrame, exports: Exports, notes: DataFrame
) -> DataFrame:
    """Enrich each link with both source texts, the token mapping it used, and the line's latest note."""
    links = distinct_links.select(*_MATCH_COLUMNS, "market_code")
    provider_references = exports.receipts.select(
        RECEIPT_ID, F.col("your_reference").alias("provider_reference")
    )
    is_token_match = F.col("match_rule").isin(
        MatchRule.GATEWAY, MatchRule.CANCELLATION_FEE
    )
    audit_trail = splittable_join(
        links, drop_sparse_duplicates(provider_references, [RECEIPT_ID]), [RECEIPT_ID]
    ).withColumn(
        "gateway_token",
        F.when(
            is_token_match,
            extract_or_null("provider_reference", patterns.GATEWAY_TOKEN),
        ),
    )
    mapping_key = [*gateway.TOKEN_KEY, "reservation_ref"]
    mappings = gateway.get_first_export_dates(exports.gateway_mapping)
    audit_trail = splittable_join(
        audit_trail, mappings, mapping_key, "left", scatter_nulls_by=LINE_ID
    )

    descriptions = exports.payment_batches.select(
        LINE_ID, F.col("item_description").alias("source_description")
    )
    descriptions = drop_sparse_duplicates(descriptions, [LINE_ID])
    line_evidence = descriptions.join(
        get_latest_notes(notes, "reviewer", "decision"), LINE_ID, "left"
    )
    return splittable_join(audit_trail, line_evidence, [LINE_ID]).select(
        *_MATCH_COLUMNS,
        "source_description",
        "provider_reference",
        "gateway_token",
        "mapping_export_date",
        "note_id",
        "reviewer",
        "decision",
    )
