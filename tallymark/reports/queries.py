"""Entry points that build each report from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymark.parsing import batch_lines
from tallymark.parsing.queries import parsed_receipt_lines
from tallymark.period import AS_OF
from tallymark.plans.layers import RUNTIME_SUMMARY, Layers
from tallymark.plans.reconciliation import Reconciliation
from tallymark.plans.reports import Reports
from tallymark.reports import (
    analyst,
    audit,
    batches,
    bi,
    estimates,
    kpis,
    management,
    receipts,
)
from tallymark.sources.tables import read_table

# Operational reports


def reconciliation_by_payment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch with its total, line counts by status, linked receipts, open amount and outcome."""
    return Reports.from_folder(spark, data_dir).batch_summary


def payment_batch_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch by receipt or open queue."""
    return Reports.from_folder(spark, data_dir).batch_split


def reconciled_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt line with a summary of its linked batch lines and batches."""
    return Reports.from_folder(spark, data_dir).receipt_lines


def receipt_payment_batch_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between receipt lines and payment batches."""
    return Reports.from_folder(spark, data_dir).receipt_targets


def reconciliation_by_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with its total, linked batches, exception line counts and outcome."""
    return Reports.from_folder(spark, data_dir).receipt_summary


def receipt_payment_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each receipt into linked batches, chargebacks, rejected transactions and other unlinked lines."""
    return Reports.from_folder(spark, data_dir).receipt_split


def receipt_exception_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chargebacks and rejected transactions, which are handled in a separate workflow."""
    return receipts.filter_exceptions(parsed_receipt_lines(spark, data_dir))


def reconciliation_runtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the parsed inputs and the main outputs."""
    return Layers(Reconciliation.from_folder(spark, data_dir))[RUNTIME_SUMMARY]


def matching_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines matched by each exact rule and unmatched after each stage, by market and channel."""
    return batches.build_matching_funnel(
        Reconciliation.from_folder(spark, data_dir).cascade.line_outcomes
    )


def allocatable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully matched batches, which are ready for automatic allocation."""
    return batches.get_allocatable_batches(
        Reconciliation.from_folder(spark, data_dir).cascade.line_outcomes
    )


def audit_evidence_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its raw source text, token mapping and latest review note."""
    run = Reconciliation.from_folder(spark, data_dir)
    return audit.build_audit_trail(
        run.cascade.distinct_links,
        run.exports,
        read_table(spark, data_dir, "review_notes"),
    )


# Line-level BI views


def bi_payment_batch_enriched(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each reconciled line with its age, aging bucket, auto-reconciled amount and review amount."""
    return bi.enrich_lines(
        Reconciliation.from_folder(spark, data_dir).reconciled_lines, as_of
    )


def bi_reconciliation_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily line volume, auto-reconciled and review amounts, and line counts by status."""
    return bi.compute_daily_kpis(
        Reconciliation.from_folder(spark, data_dir).cascade.line_outcomes
    )


def bi_exception_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines that are not fully matched by status, queue, market and channel."""
    return bi.exception_backlog(
        Reconciliation.from_folder(spark, data_dir).cascade.line_outcomes
    )


def bi_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, status counts and match rate for each payment channel."""
    return bi.channel_health(
        Reconciliation.from_folder(spark, data_dir).cascade.line_outcomes
    )


def bi_receipt_exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chargebacks and rejected receipt lines by day, market, channel and exception type."""
    return bi.summarise_exceptions(receipt_exception_classification(spark, data_dir))


def bi_aging_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate lines that are not fully matched by aging bucket, status and queue."""
    return bi.aging_exposure(
        Reconciliation.from_folder(spark, data_dir).cascade.line_outcomes, as_of
    )


# Dashboard seed tables and the management views built on them


def management_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the management KPIs: open batch amount, review items, chargebacks and matched amount."""
    cascade = Reconciliation.from_folder(spark, data_dir).cascade
    return kpis.compute_management_kpis(cascade.line_outcomes, cascade.receipts)


def open_vs_matched_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linked and open amounts by market and batch outcome."""
    return batches.compute_exposure_by_market(
        reconciliation_by_payment_batch(spark, data_dir)
    )


def open_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of open line amounts by market and status, for setting materiality thresholds."""
    return estimates.estimate_amount_percentiles(
        Reconciliation.from_folder(spark, data_dir).cascade.open_lines
    )


def distinct_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batch, customer and reservation counts per market by day, by month and overall."""
    columns = (
        "market_code",
        "transaction_date",
        "payment_batch_id",
        "customer_number",
        "reservation_ref",
    )
    lines = batch_lines.select_details(
        read_table(spark, data_dir, "raw_payment_batches"), *columns
    )
    return estimates.estimate_distinct_counts_by_period(lines)


# Analyst workspace tables


def batch_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's total, linked and review amounts and outcome, using business-friendly labels."""
    return analyst.batch_overview(reconciliation_by_payment_batch(spark, data_dir))


def receipt_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's total and outcome, using business-friendly labels."""
    return analyst.receipt_overview(reconciliation_by_receipt(spark, data_dir))


def payment_batch_source_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the raw batch lines, including duplicates."""
    return analyst.select_source_evidence(
        read_table(spark, data_dir, "raw_payment_batches")
    )


def receipt_source_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the raw receipt lines, including duplicates."""
    return analyst.select_source_evidence(read_table(spark, data_dir, "raw_receipts"))


def gateway_source_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the raw gateway mappings, including duplicates."""
    return analyst.select_source_evidence(
        read_table(spark, data_dir, "raw_gateway_reference_mapping")
    )


def batch_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's reconciliation targets with the batch's overall outcome."""
    reports = Reports.from_folder(spark, data_dir)
    return analyst.build_batch_grid(reports.batch_split, reports.batch_summary)


def receipt_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's reconciliation targets with the receipt's total and overall outcome."""
    reports = Reports.from_folder(spark, data_dir)
    return analyst.build_receipt_grid(reports.receipt_split, reports.receipt_summary)


def batch_breakdown_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch by receipt or queue, with a Grand Total row per batch."""
    return analyst.build_batch_breakdown(payment_batch_receipt_summary(spark, data_dir))


def receipt_breakdown_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each receipt by batch or queue, with a Grand Total row per receipt."""
    return analyst.build_receipt_breakdown(
        receipt_payment_batch_summary(spark, data_dir)
    )


def batch_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered batch lines with their receipt or queue, status and match rule."""
    run = Reconciliation.from_folder(spark, data_dir)
    lines = analyst.number_batch_lines(run.outcomes)
    return analyst.batch_line_detail(run.with_line_details(lines, "item_description"))


def receipt_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered receipt lines with their linked batches, statuses and exception type."""
    run = Reconciliation.from_folder(spark, data_dir)
    lines = analyst.number_receipt_lines(
        run.receipts.select(*analyst.RECEIPT_LINE_COLUMNS)
    )
    return analyst.receipt_line_detail(
        Reports(run).with_links_and_details(lines, "transaction_type", "your_reference")
    )


def distribution_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sentence per batch and per receipt describing how its amount is distributed."""
    reports = Reports.from_folder(spark, data_dir)
    batch_sentences = analyst.describe_batch_distribution(
        reports.batch_split, reports.batch_summary
    )
    return batch_sentences.unionByName(
        analyst.describe_receipt_distribution(
            reports.receipt_split, reports.receipt_summary
        )
    )
