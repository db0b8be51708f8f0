"""Queries that run the reconciliation controls against a data directory."""

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymark.controls import (
    diagnosis,
    impact,
    mapping_reviews,
    open_items,
    receipt_reviews,
    source_files,
    validation,
)
from tallymark.jobs.mapping_updates import (
    apply_mapping_updates,
    get_latest_valid_updates,
)
from tallymark.operators.key_filters import KeyFilter
from tallymark.parsing import gateway, receipt_lines
from tallymark.period import AS_OF, MONTH_ENDS, PREVIOUS_CLOSE
from tallymark.plans.layers import Layers
from tallymark.plans.reconciliation import Reconciliation, stage_receipts
from tallymark.plans.timeline import Timeline
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports, read_table

EXAMPLE_PROPOSAL = Rules(
    cancellation_fees={"FR": Decimal("40.00")},
    date_windows={"E_COMMERCE": 5, "CARD_PRESENT": 1},
)

# Open items


def open_balance_aging_queue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build each market's work queue of open lines, oldest first, with each line's latest note."""
    open_lines = Reconciliation.from_folder(spark, data_dir).cascade.open_lines
    return open_items.aging_queue(
        open_lines, read_table(spark, data_dir, "review_notes"), as_of
    )


def open_balance_history(
    spark: SparkSession, data_dir: str, as_of_dates: Iterable[date] = MONTH_ENDS
) -> DataFrame:
    """Compute aged open balances as of each date (month ends by default)."""
    return impact.compute_balance_history(
        Timeline.from_folder(spark, data_dir), as_of_dates
    )


def material_or_aged_open_items(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    materiality: Decimal = Decimal("1000.00"),
    review_days: int = 60,
) -> DataFrame:
    """List open lines to escalate because they are material, aged, or refunds."""
    open_lines = Reconciliation.from_folder(spark, data_dir).cascade.open_lines
    return open_items.filter_material_or_aged(
        open_lines, as_of, materiality, review_days
    )


def repeated_open_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List references to escalate because they are unresolved in multiple batches."""
    return open_items.find_repeated_references(
        Reconciliation.from_folder(spark, data_dir).cascade.open_lines
    )


def open_line_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why each line in evidence review did not match."""
    run = Reconciliation.from_folder(spark, data_dir)
    return diagnosis.diagnose_open_lines(
        run.cascade.open_lines, run.receipts, run.exports.gateway_mapping, run.rules
    )


# Receipt-side exceptions


def rejected_without_later_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected card transactions with no later successful payment."""
    receipts = stage_receipts(Exports.from_folder(spark, data_dir), "transaction_time")
    return receipt_reviews.find_unresolved_rejections(receipts)


def chargebacks_on_allocated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each chargeback to its original lines and report whether they were allocated."""
    cascade = Reconciliation.from_folder(spark, data_dir).cascade
    return receipt_reviews.trace_chargeback_origins(
        cascade.receipts, cascade.line_outcomes
    )


def amount_variance_review(
    spark: SparkSession, data_dir: str, rounding: Decimal = Decimal("0.05")
) -> DataFrame:
    """Classify over- and underpayments as fees, rounding differences or unexplained variances to escalate."""
    run = Reconciliation.from_folder(spark, data_dir)
    variances = run.with_receipt_details(run.cascade.variance_matches, "net_amount")
    return receipt_reviews.classify_variances(variances, run.rules, rounding)


def refund_fee_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund net of a cancellation fee, checked against the lines that should explain it."""
    cascade = Reconciliation.from_folder(spark, data_dir).cascade
    return receipt_reviews.validate_refund_fees(
        cascade.receipts, cascade.cancellations.support(), cascade.rules
    )


def reused_receipt_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receipt lines used more than once across the matching stages."""
    return receipt_reviews.find_reused_receipts(
        Reconciliation.from_folder(spark, data_dir).cascade.receipt_support()
    )


# Sources


def source_file_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily export files that are missing, duplicated or unusually small."""
    return source_files.build_file_inventory(
        Exports.from_folder(spark, data_dir),
        Rules.from_folder(spark, data_dir).date_windows,
    )


def gateway_mapping_audit(
    spark: SparkSession, data_dir: str, max_day_gap: int = 3
) -> DataFrame:
    """List online receipt lines whose token mapping conflicts, is stale or has an amount mismatch."""
    exports = Exports.from_folder(spark, data_dir)
    stated_receipts = receipt_lines.stated_facts(exports.receipts)
    return mapping_reviews.find_suspect_mappings(
        stated_receipts, exports.gateway_mapping, max_day_gap
    )


def missing_gateway_mappings(
    spark: SparkSession, data_dir: str, escalate_from: int = 2
) -> DataFrame:
    """List gateway tokens that appear on online receipts but are missing from the mapping."""
    exports = Exports.from_folder(spark, data_dir)
    stated_receipts = receipt_lines.stated_facts(exports.receipts)
    return mapping_reviews.find_missing_mappings(
        stated_receipts, exports.gateway_mapping, escalate_from
    )


# Validation


def validate_reporting_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the reports have the expected columns, are non-empty and include the exception outcomes."""
    return validation.check_reports(Layers(Reconciliation.from_folder(spark, data_dir)))


def validate_source_coverage(
    spark: SparkSession,
    data_dir: str,
    volumes: Mapping[str, validation.Range] = validation.DEMO_VOLUMES,
) -> DataFrame:
    """Check source volumes and channels, and that each main outcome occurs."""
    run = Reconciliation.from_folder(spark, data_dir)
    return validation.check_coverage(run.exports, Layers(run), volumes)


# Impact analysis


def historical_reanalysis(
    spark: SparkSession, data_dir: str, cutoff: date = PREVIOUS_CLOSE
) -> DataFrame:
    """List lines from an earlier reconciliation whose result changed because of late-arriving data."""
    return impact.find_late_data_changes(Timeline.from_folder(spark, data_dir), cutoff)


def mapping_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines whose status changes when the approved mapping corrections are applied."""
    run = Reconciliation.from_folder(spark, data_dir)
    updates = read_table(spark, data_dir, "mapping_updates")
    token_filter = KeyFilter.of(get_latest_valid_updates(updates), gateway.TOKEN_KEY)
    source_mapping = token_filter.possible(
        gateway.filter_valid_entries(run.exports.gateway_mapping)
    )
    return impact.compute_mapping_impact(
        run, apply_mapping_updates(source_mapping, updates), token_filter
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposal: Rules = EXAMPLE_PROPOSAL
) -> DataFrame:
    """Compare line counts and totals by status before and after a proposed rule change, as evidence for approval."""
    return impact.compute_rules_impact(
        Reconciliation.from_folder(spark, data_dir), proposal
    )
