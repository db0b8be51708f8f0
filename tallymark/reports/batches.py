"""Payment batch reports, built from the weighted outcomes of the matching cascade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import total, sum_or_zero, sum_where
from tallymark.functions.text import collect_distinct_codes, format_sorted_list
from tallymark.functions.weights import weighted_count, weighted_sum
from tallymark.matching.outcomes import has_status, is_open, with_batch_total
from tallymark.operators.staging import stage
from tallymark.vocabulary import BatchOutcome, MatchRule, Status

BATCH_KEY = ("payment_batch_id", "market_code", "channel_type")

_STATUS_COUNTS = {
    "matched_line_count": Status.MATCH,
    "rejected_line_count": Status.REJECTED,
    "check_line_count": Status.CHECK,
    "missing_reference_line_count": Status.MISSING_REFERENCE,
}
_EXACT_RULE_COUNTS = {
    "invoice_lines": MatchRule.INVOICE,
    "reservation_lines": MatchRule.RESERVATION,
    "acquirer_lines": MatchRule.ACQUIRER,
    "gateway_lines": MatchRule.GATEWAY,
}


def summary(receipt_shares: DataFrame) -> DataFrame:
    """Summarise each batch by market and channel: total, line counts by status, linked receipts and outcome.

    Lines are pre-aggregated by receipt to avoid skew from very large batches. The final aggregation
    then sends only one row per receipt to a batch's task, which it needs for the receipt list anyway.
    """
    per_receipt = receipt_shares.groupBy(*BATCH_KEY, "receipt_ref").agg(
        F.min("transaction_date").alias("transaction_date"),
        weighted_count().alias("line_count"),
        weighted_sum("line_total").alias("amount"),
        *(
            weighted_count(has_status(status)).alias(name)
            for name, status in _STATUS_COUNTS.items()
        ),
    )
    outcome = (
        F.when(
            F.sum("check_line_count") + F.sum("missing_reference_line_count") > 0,
            BatchOutcome.CHECK,
        )
        .when(F.sum("rejected_line_count") > 0, BatchOutcome.REJECTED)
        .otherwise(BatchOutcome.MATCHED)
    )
    return per_receipt.groupBy(*BATCH_KEY).agg(
        F.min("transaction_date").alias("transaction_date"),
        F.sum("line_count").alias("line_count"),
        total("amount").alias("payment_batch_total"),
        *(F.sum(name).alias(name) for name in _STATUS_COUNTS),
        F.count("receipt_ref").alias("linked_receipt_count"),
        format_sorted_list(F.collect_list("receipt_ref")).alias("linked_receipts"),
        sum_where(F.isnotnull("receipt_ref"), "amount").alias("linked_receipt_total"),
        sum_where(F.isnull("receipt_ref"), "amount").alias("open_line_total"),
        outcome.alias("reconciliation_outcome"),
    )


def split(receipt_shares: DataFrame) -> DataFrame:
    """Break down each batch by reconciliation target: a receipt or one of the two open queues."""
    targets = receipt_shares.groupBy(*BATCH_KEY, "reconciliation_target").agg(
        F.min("transaction_date").alias("transaction_date"),
        weighted_count().alias("line_count"),
        weighted_sum("line_total").alias("linked_amount"),
        collect_distinct_codes("match_status", Status.ALL).alias("line_statuses"),
    )
    targets = stage(targets, "batch-targets")
    batch_totals = targets.groupBy("payment_batch_id").agg(
        total("linked_amount").alias("payment_batch_total")
    )
    return with_batch_total(targets, batch_totals).select(
        *BATCH_KEY,
        "transaction_date",
        "payment_batch_total",
        "reconciliation_target",
        "line_count",
        "linked_amount",
        "line_statuses",
    )


def get_allocatable_batches(outcomes: DataFrame) -> DataFrame:
    """Return the batches that can be allocated automatically because every line has status ``MATCH``."""
    by_batch = outcomes.where(F.isnotnull("payment_batch_id")).groupBy(
        "payment_batch_id"
    )
    batch_metrics = by_batch.agg(
        F.min("transaction_date").alias("transaction_date"),
        F.count("*").alias("line_count"),
        total("line_total").alias("payment_batch_total"),
        F.count_distinct("receipt_ref").alias("receipt_count"),
        F.every(has_status(Status.MATCH)).alias("is_ready"),
    )
    return batch_metrics.where("is_ready").drop("is_ready")


def compute_exposure_by_market(batch_summary: DataFrame) -> DataFrame:
    """Aggregate linked and open amounts by market and batch outcome."""
    return batch_summary.groupBy("market_code", "reconciliation_outcome").agg(
        F.count("*").alias("payment_batches"),
        sum_or_zero("payment_batch_total").alias("payment_batch_amount"),
        sum_or_zero("linked_receipt_total").alias("linked_amount"),
        sum_or_zero("open_line_total").alias("open_amount"),
    )


def build_matching_funnel(line_outcomes: DataFrame) -> DataFrame:
    """Count the lines matched by each exact rule and unmatched after each stage, by market and channel."""
    rule = F.col("match_rule")
    unmatched_after_fee = (*Status.OPEN, Status.AMOUNT_VARIANCE)
    return line_outcomes.groupBy("market_code", "channel_type").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(rule == value).alias(name)
            for name, value in _EXACT_RULE_COUNTS.items()
        ),
        F.count_if(has_status(*unmatched_after_fee, Status.CANCELLATION_FEE)).alias(
            "unmatched_after_exact"
        ),
        F.count_if(has_status(*unmatched_after_fee)).alias("unmatched_after_fee"),
        F.count_if(is_open()).alias("unmatched_after_variance"),
        sum_where(is_open(), "line_total").alias("open_amount"),
    )
