"""Approximate metrics computed from mergeable, bounded-size sketches."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import AMOUNT_TYPE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalised rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_DISTINCT_COUNTS = {
    "payment_batches": "payment_batch_id",
    "customers": "customer_number",
    "reservations": "reservation_ref",
}


def estimate_amount_percentiles(open_lines: DataFrame) -> DataFrame:
    """Estimate percentiles of absolute line amounts by market and status, for setting materiality thresholds.

    Amounts are sketched as integer cents so that every estimate is a value present in the data.
    """
    abs_amount = F.abs("line_total")
    grouped = open_lines.where(abs_amount.isNotNull()).groupBy(
        "market_code", "match_status"
    )
    sketches = grouped.agg(
        F.count("*").alias("line_count"),
        F.kll_sketch_agg_bigint(
            (abs_amount * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
        ).alias("cents"),
        F.max(abs_amount).alias("max_amount"),
    )
    quantiles = [
        (F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)) * Decimal("0.01"))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return sketches.select(
        "market_code", "match_status", "line_count", *quantiles, "max_amount"
    )


def estimate_distinct_counts_by_period(parsed_lines: DataFrame) -> DataFrame:
    """Estimate distinct batch, customer and reservation counts per market by day, by month and overall.

    Lines are aggregated once into daily sketches, which are merged for the monthly and overall counts.
    """
    daily_sketches = parsed_lines.groupBy("market_code", "transaction_date").agg(
        F.count("*").alias("line_count"),
        # HLL sketches ignore empty strings, so prefix every value to make sure they are counted.
        *(
            F.hll_sketch_agg(F.concat(F.lit("="), column), DISTINCT_SKETCH_BITS).alias(
                name
            )
            for name, column in _DISTINCT_COUNTS.items()
        ),
    )
    day = F.col("transaction_date")
    period_starts = F.create_map(
        F.lit("DAY"),
        day,
        F.lit("MONTH"),
        F.trunc(day, "month"),
        F.lit("ALL"),
        F.lit(None),
    )
    periods = daily_sketches.select(
        "*", F.explode(period_starts).alias("grain", "period_start")
    )
    periods = periods.where(day.isNotNull() | (F.col("grain") == "ALL"))
    return periods.groupBy("market_code", "grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNTS
        ),
    )
