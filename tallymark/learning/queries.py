"""Queries that produce model-based suggestions and forecasts for a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymark.learning import clearance, decisions, forecast
from tallymark.matching.outcomes import has_status
from tallymark.parsing import receipt_lines
from tallymark.period import AS_OF, FIRST_DAY, PREVIOUS_CLOSE
from tallymark.plans.reconciliation import Reconciliation
from tallymark.plans.reports import Reports
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports, read_table
from tallymark.vocabulary import Status

# Receipts for the last two days are still arriving.
LAST_COMPLETE_DAY = AS_OF - timedelta(days=2)
START_OF_MONTH = PREVIOUS_CLOSE + timedelta(days=1)


def review_decision_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = START_OF_MONTH
) -> DataFrame:
    """Suggest a decision for each undecided review line, based on decisions made before the cutoff."""
    notes = read_table(spark, data_dir, "review_notes")
    return decisions.suggest_decisions(
        Reconciliation.from_folder(spark, data_dir), notes, cutoff
    )


def open_line_clearance_scores(
    spark: SparkSession, data_dir: str, cutoff: date = PREVIOUS_CLOSE
) -> DataFrame:
    """Score each line open at the cutoff with the probability that late-arriving files will clear it."""
    return clearance.predict_clearance(
        Exports.from_folder(spark, data_dir), Rules.from_folder(spark, data_dir), cutoff
    )


def daily_receipt_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_COMPLETE_DAY,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily accepted receipt line counts and amounts per market and channel."""
    columns = (
        "market_code",
        "channel_type",
        "transaction_date",
        "transaction_status",
        "gross_amount",
    )
    lines = receipt_lines.details(read_table(spark, data_dir, "raw_receipts"), *columns)
    return forecast.forecast_receipts(lines, first_day, last_day, horizon_days)
