"""Data quality checks for the gateway mapping: suspect entries and missing tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import sum_or_zero
from tallymark.matching.links import RECEIPT_ID
from tallymark.operators.joins import anti_join, splittable_join
from tallymark.parsing.gateway import TOKEN_KEY, filter_valid_entries
from tallymark.parsing.receipt_lines import is_chargeback, is_online


def find_suspect_mappings(
    stated_receipts: DataFrame, mapping: DataFrame, max_day_gap: int
) -> DataFrame:
    """Return online receipt lines whose token maps to multiple reservations or has a date or amount mismatch.

    Mapping entries are aggregated by token before the join to receipts. Distinct dates have bounded
    cardinality and are collected into a set; amounts are unbounded, so they use a separate join.
    """
    entries = filter_valid_entries(mapping)
    token_stats = entries.groupBy(*TOKEN_KEY).agg(
        F.count_distinct("merchant_reference").alias("reference_count"),
        F.collect_set("transaction_date").alias("entry_days"),
    )
    amounts = entries.select(
        *TOKEN_KEY, F.col("amount").alias("gross_amount")
    ).distinct()

    mapped = splittable_join(stated_receipts.where(is_online()), token_stats, TOKEN_KEY)
    day_gaps = F.transform(
        "entry_days", lambda day: F.abs(F.datediff(day, "transaction_date"))
    )
    mapped = mapped.withColumn("nearest_day_gap", F.array_min(day_gaps))
    joined = splittable_join(
        mapped,
        amounts.withColumn("amount_agrees", F.lit(True)),
        amounts.columns,
        "left",
    )
    finding = (
        F.when(F.col("reference_count") > 1, "CONFLICT")
        .when(
            F.isnull("nearest_day_gap") | (F.col("nearest_day_gap") > max_day_gap),
            "STALE",
        )
        .when(F.isnull("amount_agrees"), "AMOUNT_DIFFERS")
    )
    return joined.select(
        RECEIPT_ID,
        *TOKEN_KEY,
        "gross_amount",
        "reference_count",
        "nearest_day_gap",
        F.isnotnull("amount_agrees").alias("amount_agrees"),
        finding.alias("finding"),
    ).where(F.isnotnull("finding"))


def find_missing_mappings(
    stated_receipts: DataFrame, mapping: DataFrame, escalation_threshold: int
) -> DataFrame:
    """Return online payment tokens missing from their market's mapping, flagging recurring ones for escalation."""
    receipts_with_token = stated_receipts.where(
        is_online() & F.isnotnull("gateway_token") & ~is_chargeback()
    )
    unmapped = anti_join(receipts_with_token, filter_valid_entries(mapping), TOKEN_KEY)
    return unmapped.groupBy("market_code", "gateway_token").agg(
        F.count("*").alias("receipt_line_count"),
        sum_or_zero("gross_amount").alias("gross_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        (F.count("*") >= escalation_threshold).alias("escalate"),
    )
