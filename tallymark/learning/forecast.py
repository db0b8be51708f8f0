"""Forecast daily accepted receipt volume with a per-weekday intercept and a shared linear trend.

The least-squares fit has a closed form. With the day index centred within each weekday, the
intercepts are weekday means and the slope is a single weighted sum. Every series is therefore fitted
with two aggregations, and days without receipts need no zero-filled rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null
from tallymark.parsing.receipt_lines import is_accepted

DAYS_PER_WEEK = 7

_SERIES_KEY = ["market_code", "channel_type"]


def forecast_receipts(
    receipt_lines: DataFrame, first_day: date, last_day: date, horizon_days: int
) -> DataFrame:
    """Fit line counts and amounts per market and channel over the period, and forecast ``horizon_days`` ahead."""
    period_days = (last_day - first_day).days + 1
    if period_days <= DAYS_PER_WEEK:
        raise ValueError(
            "Fitting a trend beside the weekday levels takes more than one week of history."
        )
    days_by_weekday = [
        range(weekday, period_days, DAYS_PER_WEEK) for weekday in range(DAYS_PER_WEEK)
    ]
    # Offsets from each weekday's midpoint are measured in half days to keep the weighted sums exact.
    midpoints = [days[0] + days[-1] for days in days_by_weekday]
    sum_squared_offsets = sum(
        (2 * day - midpoints[day % DAYS_PER_WEEK]) ** 2 for day in range(period_days)
    )

    day = F.col("day")
    offset = 2 * day - F.lit(midpoints)[day % DAYS_PER_WEEK]
    history_df = receipt_lines.where(
        is_accepted() & F.col("transaction_date").between(first_day, last_day)
    )
    history_df = history_df.dropna(subset=_SERIES_KEY).withColumn(
        "day", F.datediff("transaction_date", F.lit(first_day))
    )
    daily_df = history_df.groupBy(*_SERIES_KEY, "day").agg(
        F.count("*").alias("lines"), zero_if_null(F.sum("gross_amount")).alias("amount")
    )

    def fit(measure: str) -> Column:
        intercepts = [
            F.sum(
                F.when(day % DAYS_PER_WEEK == weekday, F.col(measure)).otherwise(0)
            ).cast("double")
            / len(days)
            for weekday, days in enumerate(days_by_weekday)
        ]
        slope = F.sum(offset * F.col(measure)).cast("double") / sum_squared_offsets
        return F.struct(
            F.array(*intercepts).alias("levels"), slope.alias("slope")
        ).alias(measure)

    def predict(measure: str) -> Column:
        intercept = F.col(f"{measure}.levels")[day % DAYS_PER_WEEK]
        slope = F.col(f"{measure}.slope")
        return (intercept + slope * offset).alias(f"expected_{measure}")

    coefficients_df = daily_df.groupBy(_SERIES_KEY).agg(
        F.sum("lines").alias("history_lines"), fit("lines"), fit("amount")
    )
    horizon_df = coefficients_df.withColumn(
        "day",
        F.explode(
            F.sequence(F.lit(period_days), F.lit(period_days + horizon_days - 1))
        ),
    )
    forecast_date = F.date_add(F.lit(first_day), day).alias("forecast_date")
    return horizon_df.select(
        *_SERIES_KEY,
        forecast_date,
        "history_lines",
        predict("lines"),
        predict("amount"),
    )
