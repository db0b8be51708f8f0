"""Queries that compute additional matches, suggestions and groupings from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.plans.reconciliation import Reconciliation, stage_facts
from tallymark.plans.reports import Reports
from tallymark.recovery import (
    exhaustion,
    grouping,
    occurrences,
    suggestions,
    totals,
    transfers,
)
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports, read_table


def occurrence_paired_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact matches that pair repeated references by occurrence number."""
    lines, receipts = stage_facts(
        Exports.from_folder(spark, data_dir), "transaction_time"
    )
    return occurrences.match_by_occurrence(
        lines, receipts, Rules.from_folder(spark, data_dir)
    )


def exact_matches_to_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat exact matching on unmatched records to recover lines whose best candidate matched another line."""
    return exhaustion.match_until_exhausted(
        Reconciliation.from_folder(spark, data_dir).cascade
    )


def split_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations whose unsettled lines and receipts have equal totals."""
    cascade = Reconciliation.from_folder(spark, data_dir).cascade
    return totals.find_split_payments(
        cascade.line_outcomes, cascade.receipts, cascade.receipt_uses
    )


def bank_transfer_matching(
    spark: SparkSession, data_dir: str, window_days: int = 45
) -> DataFrame:
    """Return each bank transfer with the payer's open lines that sum to its amount, or the reason it is unmatched."""
    reconciliation = Reconciliation.from_folder(spark, data_dir)
    open_lines = reconciliation.with_line_details(
        reconciliation.cascade.open_lines, "customer_number"
    )
    return transfers.match_transfers(
        open_lines, read_table(spark, data_dir, "lump_sum_receipts"), window_days
    )


def near_reference_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair open lines with unlinked receipts whose invoice or reservation reference differs by one typo."""
    reconciliation = Reconciliation.from_folder(spark, data_dir)
    return suggestions.suggest_fuzzy_reference_matches(
        reconciliation.cascade.open_lines,
        Reports(reconciliation).unlinked_receipts,
        reconciliation.rules,
    )


def unreferenced_line_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an unlinked receipt by amount and date for each line without a reference, with the candidate count."""
    reconciliation = Reconciliation.from_folder(spark, data_dir)
    return suggestions.suggest_for_unreferenced_lines(
        reconciliation.cascade.open_lines,
        Reports(reconciliation).unlinked_receipts,
        reconciliation.rules,
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches and receipts that are transitively connected by matches so they can be signed off together."""
    cascade = Reconciliation.from_folder(spark, data_dir).cascade
    return grouping.settlement_groups(cascade.settlement_ties, cascade.line_outcomes)


def booking_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batch lines and receipt lines connected by shared references into cases."""
    return grouping.assign_cases(*stage_facts(Exports.from_folder(spark, data_dir)))
