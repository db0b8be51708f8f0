"""Receipt reports, built from parsed receipt lines and their links from the matching cascade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import TOTAL_TYPE, zero_if_null, total
from tallymark.functions.text import collect_distinct_codes, format_sorted_list
from tallymark.functions.weights import WEIGHT_COLUMN
from tallymark.matching.links import RECEIPT_ID
from tallymark.operators.joins import splittable_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.parsing.receipt_lines import is_chargeback, is_online, is_rejected
from tallymark.sources.schemas import RECEIPT_LINE
from tallymark.vocabulary import ReceiptOutcome, Status, UnlinkedTarget

RECEIPT_KEY = ("receipt_ref", "market_code", "channel_type")
_TARGET_KEY = (
    RECEIPT_ID,
    "receipt_ref",
    "receipt_date",
    "market_code",
    "receipt_channel",
    "payment_batch_id",
)

RECONCILED_COLUMNS = (
    *RECEIPT_LINE.names,
    "reservation_ref",
    "invoice_ref",
    "receipt_exception_type",
    "reference_resolution_method",
    "linked_payment_batch_line_count",
    "linked_payment_batch_total",
    "linked_statuses",
    "linked_payment_batches",
)


def filter_exceptions(parsed_receipts: DataFrame) -> DataFrame:
    """Return chargebacks and rejected transactions, which have a separate workflow regardless of match status."""
    return parsed_receipts.where(is_chargeback() | is_rejected()).select(
        RECEIPT_ID,
        "receipt_ref",
        "transaction_date",
        "market_code",
        "channel_type",
        "transaction_status",
        "receipt_exception_type",
        "source_capture_method",
        "gross_amount",
        "net_amount",
        "your_reference",
        "reservation_ref",
        "invoice_ref",
    )


def with_links(receipts: DataFrame, batch_links: DataFrame) -> DataFrame:
    """Add the count, total, statuses and batch IDs of the batch lines linked to each receipt line."""
    link_summary = batch_links.groupBy(RECEIPT_ID).agg(
        F.sum("line_count").alias("linked_payment_batch_line_count"),
        total("amount").alias("linked_payment_batch_total"),
        collect_distinct_codes("match_status", Status.LINKED).alias("linked_statuses"),
        format_sorted_list(F.collect_set("payment_batch_id")).alias(
            "linked_payment_batches"
        ),
    )
    metric_columns = ("linked_payment_batch_line_count", "linked_payment_batch_total")
    joined = receipts.join(link_summary, RECEIPT_ID, "left")
    return joined.withColumns({name: zero_if_null(name) for name in metric_columns})


def filter_unlinked(receipts: DataFrame, linked_receipts: DataFrame) -> DataFrame:
    """Return the receipt lines that are not in ``linked_receipts``.

    ``linked_receipts`` contains each receipt line at most once per stage and mapping.
    """
    linked_ids = linked_receipts.select(RECEIPT_ID).hint("merge")
    # The first anti join shuffles only IDs; the second shuffles full rows for only the few unlinked candidates.
    unlinked_filter = KeyFilter.of(
        splittable_join(receipts, linked_ids, [RECEIPT_ID], "left_anti"), [RECEIPT_ID]
    )
    return splittable_join(
        unlinked_filter.possible(receipts), linked_ids, [RECEIPT_ID], "left_anti"
    )


def get_batch_links(receipts: DataFrame, batch_links: DataFrame) -> DataFrame:
    """Aggregate links by receipt line and batch. A line with conflicting mappings counts once per mapping.

    Most receipt lines have at most one mapping and a single ``batch_links`` row, so they bypass the shuffle.
    """
    mapping_counts = (
        receipts.where(is_online())
        .groupBy(RECEIPT_ID)
        .agg(F.count("*").alias("mappings"))
    )
    conflicts = mapping_counts.where("mappings > 1")
    duplicate_filter = KeyFilter.of_repeated(
        batch_links.select(RECEIPT_ID).union(conflicts.select(RECEIPT_ID)), [RECEIPT_ID]
    )
    candidates = splittable_join(
        duplicate_filter.possible(batch_links), conflicts, [RECEIPT_ID], "left"
    )
    multiplier = F.coalesce("mappings", F.lit(1))
    aggregated_links = candidates.groupBy(*_TARGET_KEY).agg(
        F.sum(multiplier * F.col(WEIGHT_COLUMN)).alias(
            "linked_payment_batch_line_count"
        ),
        total(multiplier * F.col("amount")).alias("linked_amount"),
        collect_distinct_codes("match_status", Status.LINKED).alias("linked_statuses"),
    )
    unique_links = duplicate_filter.excluded(batch_links).select(
        *_TARGET_KEY, WEIGHT_COLUMN, F.col("amount").cast(TOTAL_TYPE), "match_status"
    )
    column_renames = {
        "receipt_date": "transaction_date",
        "receipt_channel": "channel_type",
    }
    return aggregated_links.union(unique_links).withColumnsRenamed(column_renames)


def summary(receipts: DataFrame, receipt_targets: DataFrame) -> DataFrame:
    """Summarise each receipt by market and channel: total, linked batches, exception line counts and outcome.

    Groups with a null in the join key are kept but reported as having no links.
    """
    receipt_metrics = receipts.groupBy(*RECEIPT_KEY).agg(
        F.min("transaction_date").alias("transaction_date"),
        F.count("*").alias("receipt_line_count"),
        total("gross_amount").alias("receipt_total"),
        F.count_if(is_chargeback()).alias("chargeback_line_count"),
        F.count_if(is_rejected()).alias("rejected_line_count"),
    )
    # Stack each link into a batch row and a receipt line row to deduplicate both in a single aggregation.
    batch_id = F.col("payment_batch_id")
    line_id = F.col(RECEIPT_ID)
    null = F.lit(None)
    stack_expr = F.stack(
        F.lit(2), batch_id, null, F.col("linked_amount"), null, line_id, null
    )
    stacked = receipt_targets.select(
        *RECEIPT_KEY, stack_expr.alias("payment_batch_id", RECEIPT_ID, "amount")
    )
    deduplicated = stacked.groupBy(*RECEIPT_KEY, batch_id, line_id).agg(
        F.sum("amount").alias("amount")
    )
    link_summary = deduplicated.groupBy(*RECEIPT_KEY).agg(
        F.sum("amount").alias("linked_amount"),
        F.count(RECEIPT_ID).alias("linked_lines"),
        F.count("payment_batch_id").alias("batch_count"),
        format_sorted_list(F.collect_list("payment_batch_id")).alias(
            "linked_payment_batches"
        ),
    )

    unreconciled_count = F.col("receipt_line_count") - zero_if_null("linked_lines")
    outcome = (
        F.when(F.col("chargeback_line_count") > 0, ReceiptOutcome.CHARGEBACK)
        .when(F.col("rejected_line_count") > 0, ReceiptOutcome.REJECTED)
        .when(unreconciled_count > 0, ReceiptOutcome.UNLINKED)
        .otherwise(ReceiptOutcome.LINKED)
    )
    return receipt_metrics.join(link_summary, list(RECEIPT_KEY), "left").select(
        *RECEIPT_KEY,
        "transaction_date",
        "receipt_line_count",
        "receipt_total",
        zero_if_null("linked_amount")
        .cast(TOTAL_TYPE)
        .alias("linked_payment_batch_total"),
        zero_if_null("linked_lines").alias("reconciled_receipt_line_count"),
        unreconciled_count.alias("unreconciled_receipt_line_count"),
        "chargeback_line_count",
        "rejected_line_count",
        zero_if_null("batch_count").alias("linked_batch_group_count"),
        "linked_payment_batches",
        outcome.alias("reconciliation_outcome"),
    )


def split(receipt_targets: DataFrame, unlinked_receipts: DataFrame) -> DataFrame:
    """Break down each receipt into linked batches, chargebacks, rejected transactions and other unlinked lines."""
    first_date = F.min("transaction_date").alias("transaction_date")
    # receipt_targets has one row per receipt line and batch, so the row count is the distinct line count.
    linked_totals = receipt_targets.groupBy(*RECEIPT_KEY, "payment_batch_id").agg(
        first_date,
        F.count("*").alias("line_count"),
        total("linked_amount").alias("linked_amount"),
        format_sorted_list(F.collect_set("linked_statuses")).alias("line_statuses"),
    )
    target = (
        F.when(is_chargeback(), UnlinkedTarget.CHARGEBACK)
        .when(is_rejected(), UnlinkedTarget.REJECTED)
        .otherwise(UnlinkedTarget.UNLINKED)
    )
    unlinked_totals = unlinked_receipts.groupBy(
        *RECEIPT_KEY, target.alias("payment_batch_id")
    ).agg(
        first_date,
        F.count("*").alias("line_count"),
        total("gross_amount").alias("linked_amount"),
    )
    return linked_totals.unionByName(
        unlinked_totals.withColumn("line_statuses", F.col("payment_batch_id"))
    ).select(
        *RECEIPT_KEY,
        "transaction_date",
        "payment_batch_id",
        "line_count",
        "linked_amount",
        "line_statuses",
    )
