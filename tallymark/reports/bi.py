"""Line-level BI views: daily KPIs, backlog, channel health and aging. Batch line aggregates are weighted."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.aging import aging_bucket, days_open
from tallymark.functions.money import AMOUNT_TYPE, rounded_percentage, total
from tallymark.functions.weights import weighted_count, weighted_sum
from tallymark.matching.outcomes import has_status
from tallymark.sources.schemas import PAYMENT_BATCH_LINE
from tallymark.vocabulary import Status

EXCEPTION_KEY = (
    "transaction_date",
    "market_code",
    "channel_type",
    "receipt_exception_type",
)


def with_age(lines: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_open`` and ``aging_bucket``."""
    with_days_open = lines.withColumn("days_open", days_open("transaction_date", as_of))
    return with_days_open.withColumn("aging_bucket", aging_bucket("days_open"))


def enrich_lines(reconciled_lines: DataFrame, as_of: date) -> DataFrame:
    """Return each reconciled line with its age, auto-reconciled amount and review amount."""
    return with_age(reconciled_lines, as_of).select(
        *PAYMENT_BATCH_LINE.names,
        "primary_reference",
        "receipt_ref",
        "match_rule",
        "match_status",
        "workflow_queue",
        "days_open",
        "aging_bucket",
        _auto_reconciled_amount().alias("auto_reconciled_amount"),
        _review_amount().alias("review_amount"),
    )


def compute_daily_kpis(line_outcomes: DataFrame) -> DataFrame:
    return line_outcomes.groupBy("transaction_date").agg(
        weighted_count().alias("payment_batch_line_count"),
        weighted_sum("line_total").alias("payment_batch_total"),
        weighted_sum(_auto_reconciled_amount()).alias("auto_reconciled_amount"),
        weighted_sum(_review_amount()).alias("review_amount"),
        weighted_count(has_status(Status.MATCH)).alias("match_line_count"),
        weighted_count(has_status(Status.CHECK)).alias("check_line_count"),
        weighted_count(has_status(Status.REJECTED)).alias("rejected_line_count"),
    )


def exception_backlog(line_outcomes: DataFrame) -> DataFrame:
    backlog = line_outcomes.where(~has_status(Status.MATCH))
    return backlog.groupBy(
        "match_status", "workflow_queue", "market_code", "channel_type"
    ).agg(
        weighted_count().alias("payment_batch_line_count"),
        weighted_sum("line_total").alias("payment_batch_amount"),
        weighted_sum(_review_amount()).alias("review_amount"),
    )


def channel_health(line_outcomes: DataFrame) -> DataFrame:
    matched_count = weighted_count(has_status(Status.MATCH))
    return line_outcomes.groupBy("channel_type").agg(
        weighted_count().alias("payment_batch_line_count"),
        weighted_sum("line_total").alias("payment_batch_amount"),
        matched_count.alias("matched_line_count"),
        weighted_count(has_status(Status.CHECK)).alias("check_line_count"),
        weighted_count(has_status(Status.REJECTED)).alias("rejected_line_count"),
        rounded_percentage(matched_count, weighted_count()).alias("match_rate_pct"),
    )


def aging_exposure(line_outcomes: DataFrame, as_of: date) -> DataFrame:
    backlog = with_age(line_outcomes.where(~has_status(Status.MATCH)), as_of)
    return backlog.groupBy("aging_bucket", "match_status", "workflow_queue").agg(
        weighted_count().alias("payment_batch_line_count"),
        weighted_sum(_review_amount()).alias("review_amount"),
    )


def summarise_exceptions(exception_lines: DataFrame) -> DataFrame:
    """Aggregate receipt lines by day, market, channel and exception type."""
    return exception_lines.groupBy(*EXCEPTION_KEY).agg(
        F.count("*").alias("receipt_line_count"),
        total("gross_amount").alias("gross_amount"),
        total("net_amount").alias("net_amount"),
    )


def _auto_reconciled_amount() -> Column:
    return _amount_if(has_status(Status.MATCH))


def _review_amount() -> Column:
    """Return the line total for open and rejected lines, otherwise zero.

    Variance and cancellation fee lines have a linked receipt, so they count as neither auto-reconciled nor in review.
    """
    return _amount_if(has_status(*Status.OPEN, Status.REJECTED))


def _amount_if(condition: Column) -> Column:
    return F.when(condition, F.col("line_total")).otherwise(0).cast(AMOUNT_TYPE)
