"""Match split and grouped payments by their totals per reservation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import total
from tallymark.matching.outcomes import has_status
from tallymark.operators.rows import union_all
from tallymark.parsing.receipt_lines import is_accepted, is_chargeback
from tallymark.reports.receipts import filter_unlinked
from tallymark.vocabulary import Status


def find_split_payments(
    line_outcomes: DataFrame, receipts: DataFrame, receipt_uses: DataFrame
) -> DataFrame:
    """Return reservations whose unsettled lines and receipt lines (at least three combined) have equal totals."""
    reservation_key = ("market_code", "reservation_ref")
    lines = line_outcomes.where(
        has_status(Status.CHECK, Status.AMOUNT_VARIANCE)
    ).select(*reservation_key, "line_total")
    settled = receipt_uses.where(~has_status(Status.AMOUNT_VARIANCE))
    payments = filter_unlinked(
        receipts.where(is_accepted() & ~is_chargeback()), settled
    ).select(*reservation_key, "gross_amount")
    members = union_all([lines.dropna(), payments.dropna()])
    groups = members.groupBy(*reservation_key).agg(
        F.count("line_total").alias("line_count"),
        F.count("gross_amount").alias("receipt_line_count"),
        total("line_total").alias("total_amount"),
        total("gross_amount").alias("received"),
    )
    cardinality = F.when(F.col("line_count") == 1, "SPLIT").when(
        F.col("receipt_line_count") == 1, "GROUPED"
    )
    balanced = groups.where(
        "total_amount = received AND line_count + receipt_line_count > 2"
    )
    return balanced.drop("received").withColumn(
        "shape", cardinality.otherwise("MANY_TO_MANY")
    )
