"""Analyst workspace tables: overviews, grids, breakdowns, numbered lines and one-sentence summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.labels import (
    CHANNEL_LABELS,
    OUTCOME_LABELS,
    STATUS_LABELS,
    label,
    label_status_list,
)
from tallymark.functions.money import formatted, sum_or_zero
from tallymark.functions.ordering import nulls_last
from tallymark.functions.text import null_if_empty
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.joins import null_safe_join
from tallymark.operators.numbering import with_row_number
from tallymark.operators.staging import stage
from tallymark.vocabulary import UnlinkedTarget

# Source columns excluded from the evidence views.
_NON_EVIDENCE_COLUMNS = (
    "customer_name",
    "contract_type",
    "card_brand",
    "source_capture_method",
    "acquirer_reference",
    "net_amount",
    "export_date",
)

# The columns retained by matching that ``receipt_line_detail`` displays.
RECEIPT_LINE_COLUMNS = (
    RECEIPT_ID,
    "receipt_ref",
    "transaction_date",
    "transaction_status",
    "gross_amount",
    "receipt_exception_type",
    "invoice_ref",
    "reservation_ref",
)


def channel_column(df: DataFrame) -> str:
    return "source_channel" if "source_channel" in df.columns else "channel_type"


def select_source_evidence(raw: DataFrame) -> DataFrame:
    """Select the evidence columns of a raw export, replacing only the channel with its display label."""
    return raw.drop(*_NON_EVIDENCE_COLUMNS).withColumn(
        channel_column(raw), label(channel_column(raw), CHANNEL_LABELS)
    )


def batch_overview(batch_summary: DataFrame) -> DataFrame:
    return batch_summary.select(
        "payment_batch_id",
        "transaction_date",
        _channel_label(),
        "payment_batch_total",
        F.col("linked_receipt_total").alias("linked_amount"),
        F.col("open_line_total").alias("review_amount"),
        _overall_outcome_label(),
    )


def receipt_overview(receipt_summary: DataFrame) -> DataFrame:
    return receipt_summary.select(
        "receipt_ref",
        "transaction_date",
        _channel_label(),
        "receipt_total",
        _overall_outcome_label(),
    )


def build_batch_grid(
    batch_distribution: DataFrame, batch_summary: DataFrame
) -> DataFrame:
    """Join batch targets to batch outcomes. Targets repeat per outcome if a batch spans markets or channels."""
    outcomes = batch_summary.select("payment_batch_id", "reconciliation_outcome")
    return _build_grid(
        batch_distribution,
        outcomes,
        "payment_batch_id",
        "payment_batch_total",
        "reconciliation_target",
    )


def build_receipt_grid(
    receipt_distribution: DataFrame, receipt_summary: DataFrame
) -> DataFrame:
    """Join receipt targets to receipt totals and outcomes. Targets repeat per outcome if a receipt spans markets or channels."""
    outcomes = receipt_summary.select(
        "receipt_ref", "receipt_total", "reconciliation_outcome"
    )
    return _build_grid(
        receipt_distribution,
        outcomes,
        "receipt_ref",
        "receipt_total",
        "payment_batch_id",
    )


def build_batch_breakdown(batch_distribution: DataFrame) -> DataFrame:
    return _build_breakdown(
        batch_distribution, "payment_batch_id", "reconciliation_target"
    )


def build_receipt_breakdown(receipt_distribution: DataFrame) -> DataFrame:
    return _build_breakdown(receipt_distribution, "receipt_ref", "payment_batch_id")


def number_batch_lines(outcomes: DataFrame) -> DataFrame:
    order_by = nulls_last("transaction_date", LINE_ID, RECEIPT_ID)
    return with_row_number(outcomes, ["payment_batch_id"], order_by, "line_number")


def number_receipt_lines(receipts: DataFrame) -> DataFrame:
    order_by = nulls_last("transaction_date", RECEIPT_ID, "reservation_ref")
    return with_row_number(receipts, ["receipt_ref"], order_by, "line_number")


def batch_line_detail(numbered_lines: DataFrame) -> DataFrame:
    """Build the drill-down view of reconciled lines numbered by ``number_batch_lines``."""
    return numbered_lines.select(
        "payment_batch_id",
        "line_number",
        LINE_ID,
        "transaction_date",
        label("reconciliation_target", STATUS_LABELS).alias("target"),
        "line_total",
        label("match_status", STATUS_LABELS).alias("status"),
        "invoice_ref",
        "reservation_ref",
        "match_rule",
        "item_description",
    )


def receipt_line_detail(numbered_lines: DataFrame) -> DataFrame:
    """Build the drill-down view of reconciled receipt lines numbered by ``number_receipt_lines``."""
    target = F.coalesce(
        null_if_empty(F.col("linked_payment_batches")), F.lit(UnlinkedTarget.UNLINKED)
    )
    return numbered_lines.select(
        "receipt_ref",
        "line_number",
        RECEIPT_ID,
        "transaction_date",
        "transaction_status",
        "transaction_type",
        label(target, STATUS_LABELS).alias("target"),
        "gross_amount",
        label_status_list("linked_statuses").alias("linked_statuses"),
        label("receipt_exception_type", STATUS_LABELS).alias("receipt_exception_type"),
        "your_reference",
        "invoice_ref",
        "reservation_ref",
    )


def describe_batch_distribution(
    batch_distribution: DataFrame, batch_summary: DataFrame
) -> DataFrame:
    totals = batch_summary.select("payment_batch_id", "payment_batch_total")
    return _describe_distribution(
        "PAYMENT_BATCH",
        batch_distribution,
        totals,
        "payment_batch_id",
        "reconciliation_target",
    )


def describe_receipt_distribution(
    receipt_distribution: DataFrame, receipt_summary: DataFrame
) -> DataFrame:
    totals = receipt_summary.select("receipt_ref", "receipt_total")
    return _describe_distribution(
        "RECEIPT", receipt_distribution, totals, "receipt_ref", "payment_batch_id"
    )


def _channel_label() -> Column:
    return label("channel_type", CHANNEL_LABELS).alias("channel")


def _overall_outcome_label() -> Column:
    return label("reconciliation_outcome", OUTCOME_LABELS).alias("overall_outcome")


def _target_columns(target_col: str) -> list[Column | str]:
    statuses = label_status_list("line_statuses").alias("line_statuses")
    return [
        label(target_col, STATUS_LABELS).alias("target"),
        "linked_amount",
        "line_count",
        statuses,
    ]


def _build_grid(
    distribution: DataFrame,
    outcomes: DataFrame,
    id_col: str,
    total_col: str,
    target_col: str,
) -> DataFrame:
    return null_safe_join(distribution, outcomes, [id_col]).select(
        id_col,
        "transaction_date",
        _channel_label(),
        total_col,
        *_target_columns(target_col),
        _overall_outcome_label()
    )


def _build_breakdown(
    distribution: DataFrame, id_col: str, target_col: str
) -> DataFrame:
    """Return the target rows and a Grand Total row for each batch or receipt."""
    distribution = stage(
        distribution.select(
            id_col, target_col, "linked_amount", "line_count", "line_statuses"
        ),
        "split",
    )
    totals = distribution.groupBy(id_col).agg(
        F.lit(True).alias("is_total"),
        F.lit("Grand Total").alias("target"),
        sum_or_zero("linked_amount").alias("linked_amount"),
        F.sum("line_count").alias("line_count"),
        F.lit("").alias("line_statuses"),
    )
    return distribution.select(
        id_col, F.lit(False).alias("is_total"), *_target_columns(target_col)
    ).unionByName(totals)


def _describe_distribution(
    side: str, distribution: DataFrame, totals: DataFrame, id_col: str, target_col: str
) -> DataFrame:
    """Describe how each total is split across targets. Only the aggregated targets listed in the sentence are collected."""
    order_by = (
        "transaction_date",
        target_col,
        "market_code",
        "channel_type",
        "linked_amount",
    )
    nulls_last_key = [
        part for column in order_by for part in (F.isnull(column), F.col(column))
    ]
    phrase = F.concat_ws(
        " ", F.coalesce(target_col, F.lit("None")), formatted("linked_amount")
    ).alias("phrase")
    phrases = F.sort_array(F.collect_list(F.struct(*nulls_last_key, phrase)))["phrase"]
    phrases_by_id = (
        distribution.where(F.isnotnull(id_col))
        .groupBy(id_col)
        .agg(phrases.alias("phrases"))
    )
    totals_by_id = (
        totals.toDF(id_col, "amount")
        .groupBy(id_col)
        .agg(F.sum("amount").alias("amount"))
    )

    phrase_count = F.size("phrases")
    last_phrase = F.element_at("phrases", -1)
    all_but_last = F.array_join(F.slice("phrases", 1, phrase_count - 1), ", ")
    targets_text = F.when(phrase_count == 1, last_phrase).otherwise(
        F.concat_ws(", and ", all_but_last, last_phrase)
    )
    sentence = F.format_string(
        "%s total %s is split across %s.", id_col, formatted("amount"), targets_text
    )
    return phrases_by_id.join(totals_by_id, id_col).select(
        F.lit(side).alias("side"),
        F.col(id_col).alias("object_id"),
        sentence.alias("sentence"),
    )
