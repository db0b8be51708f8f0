"""KPIs for management and for the analyst workspace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.labels import CHANNEL_LABELS
from tallymark.functions.money import zero_if_null, sum_or_zero, sum_where
from tallymark.functions.text import translate
from tallymark.matching.links import RECEIPT_ID
from tallymark.matching.outcomes import has_status, is_open
from tallymark.operators.rows import union_all
from tallymark.parsing.receipt_lines import is_chargeback
from tallymark.vocabulary import Status

ALL_CHANNELS = "All"
SCOPES = (ALL_CHANNELS, *CHANNEL_LABELS.values())


def compute_management_kpis(line_outcomes: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row with the unallocatable batch amount, review item and chargeback counts, and matched amount."""
    is_matched = has_status(Status.MATCH)
    batch_metrics = line_outcomes.groupBy("payment_batch_id").agg(
        F.sum("line_total").alias("amount"),
        F.count_if(~is_matched).alias("review_items"),
        sum_where(is_matched, "line_total").alias("matched_amount"),
    )
    chargebacks = receipts.where(is_chargeback()).select(RECEIPT_ID).distinct()
    return union_all([batch_metrics, chargebacks]).agg(
        sum_where(
            F.isnull("payment_batch_id") | (F.col("review_items") > 0), "amount"
        ).alias("open_batch_amount"),
        zero_if_null(F.sum("review_items")).alias("review_items"),
        F.count(RECEIPT_ID).alias("chargebacks"),
        sum_or_zero("matched_amount").alias("matched_amount"),
    )


def compute_kpis_by_scope(
    batch_summary: DataFrame, receipt_summary: DataFrame, reconciled_lines: DataFrame
) -> DataFrame:
    """Compute the analyst workspace KPIs for each of ``SCOPES``, with zeros for scopes that have no rows."""

    def aggregate_by_scope(df: DataFrame, *metrics: Column) -> DataFrame:
        scopes = F.array(
            F.lit(ALL_CHANNELS), translate(F.col("channel_type"), CHANNEL_LABELS)
        )
        return (
            df.withColumn("scope", F.explode(scopes))
            .where(F.isnotnull("scope"))
            .groupBy("scope")
            .agg(*metrics)
        )

    is_matched = has_status(Status.MATCH)
    partial_kpis = [
        batch_summary.sparkSession.range(1).select(
            F.explode(F.lit(list(SCOPES))).alias("scope")
        ),
        aggregate_by_scope(
            batch_summary, F.count_distinct("payment_batch_id").alias("payment_batches")
        ),
        aggregate_by_scope(
            receipt_summary, F.count_distinct("receipt_ref").alias("receipts")
        ),
        aggregate_by_scope(
            reconciled_lines,
            F.count("*").alias("line_count"),
            F.count_if(is_matched).alias("matched_line_count"),
            sum_where(is_matched, "line_total").alias("matched_amount"),
            F.count_if(is_open()).alias("review_line_count"),
            sum_where(is_open(), "line_total").alias("review_amount"),
        ),
    ]
    combined = union_all(partial_kpis)
    kpis = combined.groupBy("scope").agg(
        *(zero_if_null(F.max(name)).alias(name) for name in combined.columns[1:])
    )
    match_rate = F.try_divide(100 * F.col("matched_line_count"), F.col("line_count"))
    return kpis.withColumn("line_match_rate_pct", zero_if_null(match_rate))
