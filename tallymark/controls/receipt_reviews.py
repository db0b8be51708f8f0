"""Reviews of receipt-side exceptions: rejections, chargebacks, variances, cancellations and reuse."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import AMOUNT_TYPE, zero_if_null, total, sum_where
from tallymark.functions.weights import weighted_count
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.matching.outcomes import has_status
from tallymark.operators.joins import anti_join, splittable_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.parsing.receipt_lines import is_accepted, is_chargeback, is_rejected
from tallymark.parsing.references import (
    ACQUIRER,
    INVOICE,
    REFERENCE_KEY,
    RESERVATION,
    unpivot_valid_references,
)
from tallymark.sources.rules import Rules
from tallymark.vocabulary import ExceptionType, Status


def select_rejection_candidates(receipts: DataFrame) -> DataFrame:
    """Prefilter receipt lines for ``find_unresolved_rejections``. The result may contain duplicates."""
    rejected = receipts.where(is_rejected())
    accepted = receipts.where(is_accepted())
    retries = KeyFilter.of(
        _explode_booking_references(rejected), REFERENCE_KEY
    ).possible(_explode_booking_references(accepted))
    return rejected.union(retries.select(*receipts.columns))


def find_unresolved_rejections(parsed_receipts: DataFrame) -> DataFrame:
    """Return rejected transactions with no later successful payment for the same invoice or reservation.

    Only the latest successful payment per reference matters, so payments are aggregated before the join.
    """
    event_time = F.struct(
        "transaction_date",
        F.coalesce("transaction_time", F.lit("00:00:00")).alias("time"),
    )
    receipt_refs = _explode_booking_references(
        parsed_receipts.where(F.isnotnull("transaction_date"))
    )
    successes = receipt_refs.where(
        is_accepted() & (F.col("gross_amount") > 0) & ~is_chargeback()
    )
    latest_successes = successes.groupBy(*REFERENCE_KEY).agg(
        F.max(event_time).alias("last_success")
    )
    joined = splittable_join(
        receipt_refs.where(is_rejected()), latest_successes, REFERENCE_KEY
    )

    output_columns = (
        "receipt_ref",
        "transaction_date",
        "transaction_time",
        "market_code",
        "channel_type",
        "gross_amount",
    )
    has_reference = F.bool_or(
        F.coalesce("invoice_ref", "reservation_ref").isNotNull()
    ).alias("has_reference")
    rejections = (
        parsed_receipts.where(is_rejected())
        .groupBy(RECEIPT_ID, *output_columns)
        .agg(has_reference)
    )
    return anti_join(
        rejections, joined.where(F.col("last_success") > event_time), [RECEIPT_ID]
    )


def trace_chargeback_origins(
    receipts: DataFrame, line_outcomes: DataFrame
) -> DataFrame:
    """Trace each chargeback to the payments it disputes and report whether they were allocated."""
    chargebacks = receipts.where(is_chargeback()).select(
        RECEIPT_ID,
        "receipt_ref",
        "transaction_date",
        "market_code",
        "gross_amount",
        F.coalesce("invoice_ref", "chargeback_target_ref").alias("reference"),
        F.when(F.isnotnull("invoice_ref"), INVOICE)
        .otherwise(RESERVATION)
        .alias("reference_kind"),
    )
    is_allocated = has_status(Status.MATCH)
    payments = _explode_booking_references(line_outcomes.where(F.col("line_total") > 0))
    payment_stats = (
        KeyFilter.of(chargebacks, REFERENCE_KEY)
        .possible(payments)
        .groupBy(*REFERENCE_KEY)
        .agg(
            F.count("*").alias("original_line_count"),
            F.count_if(is_allocated).alias("allocated_line_count"),
            sum_where(is_allocated, "line_total").alias("allocated_amount"),
        )
    )
    finding = (
        F.when(F.isnull("reference"), "NO_REFERENCE")
        .when(F.isnull("original_line_count"), "NOT_FOUND")
        .when(F.col("allocated_line_count") == 0, "NOT_ALLOCATED")
        .otherwise("ALLOCATED")
    )
    joined = splittable_join(
        chargebacks.distinct(),
        payment_stats,
        REFERENCE_KEY,
        "left",
        scatter_nulls_by=RECEIPT_ID,
    )
    return joined.select(
        RECEIPT_ID,
        "receipt_ref",
        "transaction_date",
        "market_code",
        "gross_amount",
        F.col("reference").alias("original_reference"),
        *(
            zero_if_null(name).alias(name)
            for name in (
                "original_line_count",
                "allocated_line_count",
                "allocated_amount",
            )
        ),
        finding.alias("finding"),
    )


def classify_variances(
    variance_matches: DataFrame, rules: Rules, rounding_tolerance: Decimal
) -> DataFrame:
    """Classify over- and underpayments by cause. The input must include the receipt's ``net_amount`` column."""
    abs_variance = F.abs("variance_amount")
    explanation = (
        F.when(F.col("line_total") == F.col("net_amount"), "PROVIDER_CHARGE")
        .when(abs_variance == rules.cancellation_fee(), "CANCELLATION_FEE")
        .when(abs_variance <= rounding_tolerance, "ROUNDING")
    )
    return variance_matches.select(
        LINE_ID,
        RECEIPT_ID,
        "market_code",
        "line_total",
        "receipt_amount",
        "variance_amount",
        F.when(F.abs("receipt_amount") > F.abs("line_total"), "OVER")
        .otherwise("UNDER")
        .alias("direction"),
        explanation.otherwise("UNEXPLAINED").alias("explanation"),
        explanation.isNull().alias("escalate"),
    )


def validate_refund_fees(
    receipts: DataFrame, fee_support: DataFrame, rules: Rules
) -> DataFrame:
    """Validate each refund that the provider marked as net of a fee against its supporting lines."""
    fee_refunds = receipts.where(
        F.col("receipt_exception_type") == ExceptionType.REFUND_WITH_FEE
    )
    output_columns = (RECEIPT_ID, "receipt_ref", "market_code", "gross_amount")
    refunds = fee_refunds.groupBy(*output_columns).agg(
        F.count("reservation_ref").alias("reservations")
    )
    pair_counts = fee_support.groupBy(RECEIPT_ID).agg(
        _count_cancellation_pairs(weighted_count()).alias("pair_count")
    )
    fee = rules.cancellation_fee()
    finding = (
        F.when(F.col("pair_count") == 1, "CONFIRMED")
        .when(F.col("pair_count") > 1, "AMBIGUOUS")
        .when(fee.isNull(), "NO_FEE_RULE")
        .when(F.col("reservations") == 0, "NO_RESERVATION")
        .otherwise("NOT_CONFIRMED")
    )
    return refunds.join(pair_counts, RECEIPT_ID, "left").select(
        *output_columns,
        fee.alias("retained_fee"),
        (F.col("gross_amount") - fee).try_cast(AMOUNT_TYPE).alias("implied_refund"),
        zero_if_null("pair_count").alias("pair_count"),
        finding.alias("finding"),
    )


def find_reused_receipts(receipt_support: DataFrame) -> DataFrame:
    """Return receipt lines used by multiple matches, with the amount claimed in excess of their gross amount."""
    receipt_columns = (RECEIPT_ID, "receipt_ref", "market_code", "gross_amount")
    links = receipt_support.withColumnRenamed("receipt_amount", "gross_amount")
    # Exact matches are one-to-one, so only receipt lines matched in a later stage can be reused.
    later_stage_ids = (
        links.where(has_status(Status.CANCELLATION_FEE, Status.AMOUNT_VARIANCE))
        .select(RECEIPT_ID)
        .distinct()
    )
    candidate_links = splittable_join(links, later_stage_ids, [RECEIPT_ID], "left_semi")

    usage_stats = candidate_links.groupBy(*receipt_columns).agg(
        F.count_if(has_status(Status.MATCH, Status.REJECTED)).alias("exact_uses"),
        _count_cancellation_pairs(
            weighted_count(has_status(Status.CANCELLATION_FEE))
        ).alias("fee_pair_uses"),
        F.count_if(has_status(Status.AMOUNT_VARIANCE)).alias("variance_uses"),
        F.sum("line_count").alias("linked_line_count"),
        total("line_total").alias("claimed_amount"),
    )
    reused = usage_stats.where("exact_uses + fee_pair_uses + variance_uses > 1")
    return reused.withColumn(
        "excess_amount", F.col("claimed_amount") - F.col("gross_amount")
    )


def _count_cancellation_pairs(link_count: Column) -> Column:
    """Convert a link count to a pair count. Each cancellation pair has one refund link and one fee link."""
    return F.call_function("div", link_count, F.lit(2))


def _explode_booking_references(df: DataFrame) -> DataFrame:
    """Unpivot invoice and reservation references. Acquirer references identify a card transaction, not a booking."""
    return unpivot_valid_references(df).where(F.col("reference_kind") != ACQUIRER)
