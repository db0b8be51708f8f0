"""Cancellation matching: a refund line and a fee line of the same booking that sum to one net online receipt.

Dates are ignored and every combination matches, so a booking's pair count is cubic in its size. Only ``pairs``
materializes them. Everything else is aggregated from *claims*: a claim groups a booking's refunds of the same amount,
with the counts of the fee lines and receipt lines they pair with.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import AMOUNT_TYPE
from tallymark.functions.weights import WEIGHT_COLUMN
from tallymark.matching.links import (
    EVIDENCE_COLUMNS,
    LINE_ID,
    LINK_COLUMNS,
    RECEIPT_ID,
    select_evidence_columns,
)
from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.joins import Join, semi_join, splittable_join, spreading_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.limits import MAX_PAIRS_PER_KEY
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.parsing.receipt_lines import is_online, is_rejected
from tallymark.sources.rules import Rules
from tallymark.vocabulary import Channel, MatchRule

_BOOKING_KEY = ("reservation_ref", "market_code", "payment_batch_id")
_LINE_GROUP_KEY = (*_BOOKING_KEY, "line_total")
_SETTLEMENT_KEY = ("reservation_ref", "market_code", "receipt_amount")
_RECEIPT_COLUMNS = (RECEIPT_ID, "receipt_ref", "receipt_date")
_RECEIPT_CLASSIFICATION_COLUMNS = (
    "transaction_status",
    "receipt_exception_type",
    "reference_resolution_method",
)


@dataclass(frozen=True)
class Cancellations:
    """The cancellation claims in a set of open lines. ``join`` is the strategy for joining lines to receipts."""

    open_lines: DataFrame
    settlements: DataFrame
    claims: DataFrame
    join: Join

    @classmethod
    def among(
        cls, open_lines: DataFrame, receipts: DataFrame, rules: Rules, hot_refs: HotKeys
    ) -> "Cancellations":
        fee = rules.cancellation_fee()
        amount = F.col("line_total")
        # A refund plus the fee is less than the fee, which filters out most receipts before any shuffle.
        eligible_receipts = receipts.where(
            is_online() & ~is_rejected() & (F.col("gross_amount") < fee)
        )
        settlements = select_evidence_columns(
            eligible_receipts, "reservation_ref", "market_code"
        )
        receipt_counts = settlements.groupBy(*_SETTLEMENT_KEY).agg(
            F.count("*").alias("receipt_lines"),
            F.min(F.struct(*EVIDENCE_COLUMNS)).alias("first"),
        )
        fees = open_lines.where(amount == fee).groupBy(
            *_BOOKING_KEY, amount.alias("fee_amount")
        )
        refunds = open_lines.where(amount < 0).groupBy(
            *_BOOKING_KEY, amount.alias("refund_amount")
        )
        cancellations = splittable_join(
            refunds.agg(F.count("*").alias("refund_lines")),
            fees.agg(F.count("*").alias("fee_lines")),
            _BOOKING_KEY,
        ).withColumn(
            "receipt_amount",
            (F.col("refund_amount") + F.col("fee_amount")).try_cast(AMOUNT_TYPE),
        )
        claims = stage(
            splittable_join(cancellations, receipt_counts, _SETTLEMENT_KEY), "claims"
        )
        return cls(
            open_lines,
            settlements,
            claims,
            spreading_join if hot_refs else splittable_join,
        )

    @cached_property
    def are_prolific(self) -> bool:
        """Whether any line exceeds the fan-out limit. If none does, the pair count stays proportional to the input."""
        max_pairs_per_line = math.isqrt(MAX_PAIRS_PER_KEY.of(self.claims))
        return (
            not self._weights()
            .where(F.col(WEIGHT_COLUMN) > max_pairs_per_line)
            .isEmpty()
        )

    def first_links(self) -> DataFrame:
        """Return one row per open line. Paired lines get their weight and the link with the smallest receipt id."""
        links = _with_match_rule(
            self._weights().select(*_LINE_GROUP_KEY, "first.*", WEIGHT_COLUMN)
        )
        claim_filter = KeyFilter.of(self.claims, _BOOKING_KEY)
        lines = self.open_lines
        linked = splittable_join(
            claim_filter.possible(lines),
            links,
            _LINE_GROUP_KEY,
            "left",
            scatter_nulls_by=LINE_ID,
        )
        return union_all([linked, claim_filter.excluded(lines)])

    def distinct_links(self) -> DataFrame:
        """Return one row per line and receipt line that appear together in any pair."""
        amounts = self._legs().select(*_LINE_GROUP_KEY, "receipt_amount").distinct()
        lines_with_amounts = stage(
            self.join(self.open_lines, amounts, _LINE_GROUP_KEY), "expecting-lines"
        )
        return _with_match_rule(
            self.join(lines_with_amounts, self.settlements, _SETTLEMENT_KEY)
        )

    def receipt_shares(self) -> DataFrame:
        """Group paired lines by booking, amount and channel, and return each group's weight per ``receipt_ref``."""
        line_groups = self.open_lines.groupBy(*_LINE_GROUP_KEY, "channel_type").agg(
            F.count("*").alias("lines"),
            F.min("transaction_date").alias("transaction_date"),
        )
        paired_groups = splittable_join(
            line_groups, self._legs().drop("receipt_lines", "first"), _LINE_GROUP_KEY
        )
        receipt_counts = self.settlements.groupBy(*_SETTLEMENT_KEY, "receipt_ref").agg(
            F.count("*").alias("receipt_lines")
        )
        return self.join(paired_groups, receipt_counts, _SETTLEMENT_KEY).withColumn(
            WEIGHT_COLUMN, F.expr("lines * partners * receipt_lines")
        )

    def support(self, *group_columns: str) -> DataFrame:
        """Aggregate the lines matched to each receipt line, by reservation and the booking's ``group_columns``.

        ``line_count`` and ``line_total`` count each line once; the weight and ``amount`` count it once per pair.
        """
        pair_count = F.col("refund_lines") * F.col("fee_lines")
        # With a negative fee, the fee lines can be the refund lines themselves, so avoid counting them twice.
        other_fee_count = F.when(
            F.col("fee_amount") != F.col("refund_amount"), F.col("fee_lines")
        ).otherwise(0)
        claim_totals = self.claims.groupBy(*_SETTLEMENT_KEY, *group_columns).agg(
            F.sum(F.col("refund_lines") + other_fee_count).alias("line_count"),
            F.sum(
                F.expr("refund_lines * refund_amount")
                + other_fee_count * F.col("fee_amount")
            ).alias("line_total"),
            F.sum(2 * pair_count).alias(WEIGHT_COLUMN),
            F.sum(pair_count * F.col("receipt_amount")).alias("amount"),
        )
        return (self.join if group_columns else splittable_join)(
            self.settlements, claim_totals, _SETTLEMENT_KEY
        )

    def paired_receipts(self) -> DataFrame:
        """Return the ids of the receipt lines that appear in any pair."""
        return semi_join(self.settlements, self.claims, _SETTLEMENT_KEY).select(
            RECEIPT_ID
        )

    def ties(self) -> DataFrame:
        """Return (``payment_batch_id``, ``receipt_ref``) edges with the same connected components as all pairs."""
        vertices = self.claims.select(*_SETTLEMENT_KEY, "payment_batch_id").unionByName(
            self.settlements.select(*_SETTLEMENT_KEY, "receipt_ref"),
            allowMissingColumns=True,
        )
        id_columns = ("payment_batch_id", "receipt_ref")
        min_ids = (
            vertices.groupBy(*_SETTLEMENT_KEY)
            .agg(*(F.min(name).alias(f"first_{name}") for name in id_columns))
            .dropna()
        )
        edges = splittable_join(vertices, min_ids, _SETTLEMENT_KEY)
        return edges.select(
            *(F.coalesce(name, f"first_{name}").alias(name) for name in id_columns)
        )

    def pairs(self) -> DataFrame:
        """Return every combination of a refund line, a fee line and a receipt line whose amount equals their sum."""
        lines = self.open_lines.select(LINE_ID, *_LINE_GROUP_KEY, "transaction_date")
        claims = self.claims.drop("first")
        refunds = lines.toDF(
            "refund_line_id", *_BOOKING_KEY, "refund_amount", "payment_batch_date"
        )
        fees = lines.drop("transaction_date").toDF(
            "fee_line_id", *_BOOKING_KEY, "fee_amount"
        )
        join = spreading_join if self.are_prolific else splittable_join

        matched_refunds = splittable_join(
            refunds.where("refund_amount < 0"), claims, [*_BOOKING_KEY, "refund_amount"]
        )
        combinations = join(
            join(matched_refunds, self.settlements, _SETTLEMENT_KEY),
            fees,
            [*_BOOKING_KEY, "fee_amount"],
        )
        return combinations.withColumnRenamed(
            "receipt_status", "transaction_status"
        ).select(
            "refund_line_id",
            "fee_line_id",
            "payment_batch_id",
            "payment_batch_date",
            "market_code",
            "reservation_ref",
            "refund_amount",
            "fee_amount",
            F.col("receipt_amount").alias("expected_receipt_amount"),
            *_RECEIPT_COLUMNS,
            *_RECEIPT_CLASSIFICATION_COLUMNS,
        )

    def _weights(self) -> DataFrame:
        weight = F.sum(F.col("partners") * F.col("receipt_lines")).alias(WEIGHT_COLUMN)
        return (
            self._legs()
            .groupBy(*_LINE_GROUP_KEY)
            .agg(F.min("first").alias("first"), weight)
        )

    def _legs(self) -> DataFrame:
        """Explode each claim into a refund leg and a fee leg. ``partners`` is the line count of the opposite leg."""
        legs = [
            F.struct(
                F.col(f"{leg}_amount").alias("line_total"),
                F.col(f"{other_leg}_lines").alias("partners"),
            )
            for leg, other_leg in (("refund", "fee"), ("fee", "refund"))
        ]
        return self.claims.select(
            *_BOOKING_KEY,
            "receipt_amount",
            "receipt_lines",
            "first",
            F.inline(F.array(*legs)),
        )


def matches(fee_pairs: DataFrame) -> DataFrame:
    """Explode each pair into two matches in the output schema, one for its refund line and one for its fee line."""
    legs = [
        F.struct(
            F.col(f"{leg}_line_id").alias(LINE_ID),
            F.col(f"{leg}_amount").alias("line_total"),
        )
        for leg in ("refund", "fee")
    ]
    return fee_pairs.select("*", F.inline(F.array(*legs))).select(
        LINE_ID,
        "payment_batch_id",
        "payment_batch_date",
        "market_code",
        F.lit(Channel.ONLINE).alias("payment_batch_channel"),
        F.col("reservation_ref").alias("primary_reference"),
        "line_total",
        *_RECEIPT_COLUMNS,
        F.lit(Channel.ONLINE).alias("receipt_channel"),
        *_RECEIPT_CLASSIFICATION_COLUMNS,
        F.col("expected_receipt_amount").alias("receipt_amount"),
        F.lit(MatchRule.CANCELLATION_FEE).alias("match_rule"),
        F.lit(MatchRule.PRIORITIES[MatchRule.CANCELLATION_FEE]).alias("match_priority"),
    )


def links(fee_pairs: DataFrame) -> DataFrame:
    return (
        matches(fee_pairs)
        .withColumnRenamed("transaction_status", "receipt_status")
        .select(*LINK_COLUMNS)
    )


def _with_match_rule(links: DataFrame) -> DataFrame:
    return links.withColumn("match_rule", F.lit(MatchRule.CANCELLATION_FEE))
