"""Derive the status, work queue and review reason of matched and unmatched lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import translate
from tallymark.functions.weights import weighted_sum
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.joins import null_safe_join, splittable_join
from tallymark.parsing.batch_lines import (
    DETAIL_COLUMNS,
    normalise,
    parse_status,
    primary_reference,
)
from tallymark.sources.schemas import PAYMENT_BATCH_LINE
from tallymark.vocabulary import ExceptionType, MatchRule, ProviderStatus, Queue, Status

_QUEUES = {
    Status.MATCH: Queue.READY,
    Status.REJECTED: Queue.REJECTED,
    Status.CANCELLATION_FEE: Queue.REVIEW,
    Status.AMOUNT_VARIANCE: Queue.REVIEW,
    Status.CHECK: Queue.CHECK,
    Status.MISSING_REFERENCE: Queue.DATA_QUALITY,
}
_REVIEW_REASONS = {
    Status.REJECTED: ExceptionType.REJECTED_CARD,
    Status.CANCELLATION_FEE: Status.CANCELLATION_FEE,
    Status.AMOUNT_VARIANCE: Status.AMOUNT_VARIANCE,
    Status.CHECK: Status.CHECK,
}

# The columns that ``with_routing`` adds.
ROUTING_COLUMNS = (
    "primary_reference",
    "reference_parse_status",
    "workflow_queue",
    "review_reason",
)

RECONCILED_COLUMNS = (
    *PAYMENT_BATCH_LINE.names,
    "payment_batch_total",
    "invoice_ref",
    "reservation_ref",
    "acquirer_reference",
    "primary_reference",
    "reference_parse_status",
    RECEIPT_ID,
    "receipt_ref",
    "receipt_date",
    "receipt_channel",
    "receipt_status",
    "receipt_exception_type",
    "reference_resolution_method",
    "match_rule",
    "receipt_amount",
    "variance_amount",
    "match_status",
    "workflow_queue",
    "reconciliation_target",
    "review_reason",
)


def has_status(*statuses: str) -> Column:
    return F.col("match_status").isin(*statuses)


def is_open() -> Column:
    return has_status(*Status.OPEN)


def with_status(linked_lines: DataFrame) -> DataFrame:
    """Add ``match_status`` and ``reconciliation_target`` from the link columns, which are null for unmatched lines."""
    rule = F.col("match_rule")
    open_status = F.when(primary_reference().isNotNull(), Status.CHECK).otherwise(
        Status.MISSING_REFERENCE
    )
    status = (
        F.when(rule.isNull(), open_status)
        .when(F.col("receipt_status") == ProviderStatus.REJECTED, Status.REJECTED)
        .when(rule == MatchRule.CANCELLATION_FEE, Status.CANCELLATION_FEE)
        .when(rule == MatchRule.AMOUNT_VARIANCE, Status.AMOUNT_VARIANCE)
        .otherwise(Status.MATCH)
    )
    target = F.coalesce("receipt_ref", open_status)
    return linked_lines.withColumns(
        {"match_status": status, "reconciliation_target": target}
    )


def with_routing(lines: DataFrame) -> DataFrame:
    """Add ``ROUTING_COLUMNS``, derived from each line's status and references."""
    status = F.col("match_status")
    return lines.withColumns(
        {
            "primary_reference": primary_reference(),
            "reference_parse_status": parse_status(),
            "workflow_queue": translate(status, _QUEUES),
            "review_reason": translate(status, _REVIEW_REASONS),
        }
    )


def compute_batch_totals(weighted_lines: DataFrame) -> DataFrame:
    """Compute the total of each batch. Unlike a window, an aggregation distributes a very large batch across tasks."""
    return weighted_lines.groupBy("payment_batch_id").agg(
        weighted_sum("line_total").alias("payment_batch_total")
    )


def with_batch_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    return null_safe_join(
        df,
        totals.select("payment_batch_id", "payment_batch_total"),
        ["payment_batch_id"],
        "left",
    )


def build_reconciled_lines(
    outcomes_with_totals: DataFrame, raw_lines: DataFrame, has_hot_lines: bool = True
) -> DataFrame:
    """Join each line's text columns back to outcomes that have their batch total, and select the output schema.

    Unless a hot line id requires a splittable join, the deduplication and the join share a single shuffle of the
    large text columns.
    """
    line_details = (
        normalise(raw_lines).select(LINE_ID, *DETAIL_COLUMNS).dropDuplicates([LINE_ID])
    )
    join = splittable_join if has_hot_lines else DataFrame.join
    return join(outcomes_with_totals, line_details, [LINE_ID], "left").select(
        *RECONCILED_COLUMNS
    )
