"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallymark.reports import queries
from tallymark.reports.estimates import QUANTILES, estimate_amount_percentiles


def test_percentiles(spark, sample, shared_matching):
    amounts_by_group = defaultdict(list)
    for row in sample.records("line_outcomes"):
        if row["match_rule"] is None and row["line_total"] is not None:
            amounts_by_group[row["market_code"], row["match_status"]].append(
                abs(row["line_total"])
            )

    actual = queries.open_amount_percentiles(spark, sample.path).collect()
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        values = sorted(amounts_by_group[row.market_code, row.match_status])
        assert (row.line_count, row.max_amount) == (len(values), values[-1])
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_percentiles_beyond_sketch_capacity_with_max_decimal_amounts(spark):
    count = 300_000
    max_amount = Decimal("9999999999999999.99")
    amount = (F.col("id") * Decimal("0.01") - max_amount).cast("decimal(18,2)")
    group_columns = {"market_code": F.lit("GB"), "match_status": F.lit("CHECK")}
    row = estimate_amount_percentiles(
        spark.range(count).withColumns({"line_total": amount, **group_columns})
    ).first()
    assert row.max_amount == max_amount
    for name, quantile in QUANTILES.items():
        assert (
            abs(count - int((max_amount - row[name]) * 100) - quantile * count)
            < 0.005 * count
        )


def test_distinct_counts(spark, sample):
    lines_by_period = defaultdict(list)
    for row in sample.records("parsed_payment_batch_lines"):
        lines_by_period[row["market_code"], "ALL", None].append(row)
        if transaction_date := row["transaction_date"]:
            lines_by_period[row["market_code"], "DAY", transaction_date].append(row)
            lines_by_period[
                row["market_code"], "MONTH", transaction_date.replace(day=1)
            ].append(row)

    actual = queries.distinct_counts_by_period(spark, sample.path).collect()
    assert len(actual) == len(lines_by_period)
    for market, grain, period_start, line_count, *estimates in actual:
        lines = lines_by_period[market, grain, period_start]
        assert line_count == len(lines)
        for estimate, column in zip(
            estimates,
            ("payment_batch_id", "customer_number", "reservation_ref"),
            strict=True,
        ):
            exact_count = len({row[column] for row in lines} - {None})
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )
