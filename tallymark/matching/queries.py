"""Queries that return each stage of the matching cascade for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.matching import exact, fees, variance
from tallymark.matching.choice import RANK_COLUMNS, with_ranks
from tallymark.matching.links import select_match_columns
from tallymark.plans.reconciliation import Reconciliation


def exact_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of line and receipt line that matches on reference, amount and date, once per rule."""
    return select_match_columns(
        Reconciliation.from_folder(spark, data_dir).cascade.exact_candidates
    )


def exact_matches_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact candidates with their rank on both sides, to explain why a candidate was not selected."""
    candidates = Reconciliation.from_folder(spark, data_dir).cascade.exact_candidates
    return select_match_columns(
        with_ranks(candidates, exact.COST_COLUMNS), *RANK_COLUMNS
    )


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-to-one exact matches: the candidates ranked first for both their line and their receipt line."""
    return Reconciliation.from_folder(spark, data_dir).cascade.exact_matches


def unmatched_after_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed lines that remain unmatched after exact matching."""
    reconciliation = Reconciliation.from_folder(spark, data_dir)
    return reconciliation.as_parsed_lines(reconciliation.cascade.open_after_exact)


def cancellation_fee_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of refund and fee lines of the same booking that sum to one net online receipt."""
    return Reconciliation.from_folder(spark, data_dir).cascade.fee_pairs


def cancellation_fee_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund-and-fee pairs as matches, one for each of their two lines."""
    return fees.matches(cancellation_fee_pairs(spark, data_dir))


def unmatched_after_cancellation_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed lines that remain unmatched before amount variance matching."""
    reconciliation = Reconciliation.from_folder(spark, data_dir)
    return reconciliation.as_parsed_lines(reconciliation.cascade.open_after_fees)


def amount_variance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining open lines paired with receipts that share a reference but differ in amount."""
    return select_match_columns(
        Reconciliation.from_folder(spark, data_dir).cascade.variance_candidates,
        "variance_amount",
    )


def amount_variance_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance candidates with their rank on both sides, to explain why a candidate was not selected."""
    candidates = Reconciliation.from_folder(spark, data_dir).cascade.variance_candidates
    return select_match_columns(
        with_ranks(candidates, variance.ranking_columns()),
        "variance_amount",
        *RANK_COLUMNS
    )


def amount_variance_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-to-one over- and underpayments: the closest amount for both the line and the receipt line."""
    return Reconciliation.from_folder(spark, data_dir).cascade.variance_matches


def all_reconciliation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the matches from all three stages."""
    return Reconciliation.from_folder(spark, data_dir).cascade.all_matches


def reconciled_payment_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main result: every batch line with its evidence, status, work queue and review reason."""
    return Reconciliation.from_folder(spark, data_dir).reconciled_lines
