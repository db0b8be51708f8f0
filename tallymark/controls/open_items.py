"""Work queues, aging and escalation for open lines (lines with no supporting receipt)."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null, sum_or_zero
from tallymark.matching.links import LINE_ID
from tallymark.matching.outcomes import has_status
from tallymark.operators.numbering import with_row_number
from tallymark.reports.bi import with_age
from tallymark.reports.notes import get_latest_notes
from tallymark.vocabulary import Status

_ITEM_COLUMNS = (
    LINE_ID,
    "payment_batch_id",
    "market_code",
    "match_status",
    "line_total",
    "days_open",
)


def aging_queue(open_lines: DataFrame, notes: DataFrame, as_of: date) -> DataFrame:
    """Rank each market's open lines by descending age, then absolute amount, and attach each line's latest note."""
    items = with_age(open_lines, as_of).select(*_ITEM_COLUMNS, "aging_bucket")
    priority_order = [
        F.desc("days_open"),
        F.abs("line_total").desc_nulls_last(),
        F.asc(LINE_ID),
    ]
    queue = with_row_number(items, ["market_code"], priority_order, "queue_position")
    latest_notes = get_latest_notes(notes, "owner_team", "decision").withColumnRenamed(
        "note_id", "last_note_id"
    )
    return queue.join(latest_notes, LINE_ID, "left").withColumn(
        "note_count", zero_if_null("note_count")
    )


def compute_aged_balances(open_lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the count and total amount of open lines by market and aging bucket."""
    by_bucket = with_age(open_lines, as_of).groupBy(
        F.lit(as_of).alias("as_of_date"), "market_code", "aging_bucket"
    )
    return by_bucket.agg(
        F.count("*").alias("open_line_count"),
        sum_or_zero("line_total").alias("open_amount"),
    )


def filter_material_or_aged(
    open_lines: DataFrame, as_of: date, materiality: Decimal, review_days: int
) -> DataFrame:
    """Return lines that exceed the materiality threshold, are older than the review window, or are refunds."""
    conditions = {
        "is_material": F.abs("line_total") > materiality,
        "is_aged": F.col("days_open") > review_days,
        "is_refund": F.col("line_total") < 0,
    }
    flags = [
        condition.eqNullSafe(True).alias(name) for name, condition in conditions.items()
    ]
    return (
        with_age(open_lines, as_of)
        .select(*_ITEM_COLUMNS, *flags)
        .where(" OR ".join(conditions))
    )


def find_repeated_references(open_lines: DataFrame) -> DataFrame:
    """Return references that are unresolved in more than one batch."""
    by_reference = open_lines.where(has_status(Status.CHECK)).groupBy(
        "market_code", "primary_reference"
    )
    return by_reference.agg(
        F.count_distinct("payment_batch_id").alias("batch_count"),
        F.count("*").alias("line_count"),
        sum_or_zero("line_total").alias("open_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    ).where("batch_count > 1")
