"""The matching cascade over parsed lines and receipts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.weights import WEIGHT_COLUMN
from tallymark.matching import exact, fees, variance
from tallymark.matching.choice import (
    find_hot_references_prefiltered,
    find_hot_references,
)
from tallymark.matching.links import (
    EVIDENCE_COLUMNS,
    LINE_ID,
    RECEIPT_ID,
    select_match_columns,
)
from tallymark.matching.outcomes import has_status, is_open, with_routing, with_status
from tallymark.matching.records import Records
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.joins import sparse_join, splittable_join
from tallymark.operators.rows import union_all
from tallymark.operators.staging import ZSTD_OPTIONS, stage
from tallymark.sources.rules import Rules
from tallymark.vocabulary import Status

_ALLOCATION_COLUMNS = (
    "payment_batch_id",
    "market_code",
    "channel_type",
    "transaction_date",
    "line_total",
    "match_status",
    "receipt_ref",
    "reconciliation_target",
    WEIGHT_COLUMN,
)


@dataclass(frozen=True)
class Cascade:
    """Runs exact, fee and variance matching in order. Each stage processes only the lines still unmatched.

    Matched receipts remain eligible in later stages; a separate control reports such reuse.
    Stages run lazily, on first access to a dependent result. If ``keeps_matches`` is false, cleanly matched
    lines (the majority) are not staged and are recomputed for every result that includes them.
    """

    records: Records
    rules: Rules
    keeps_matches: bool = True

    @classmethod
    def over(
        cls,
        lines_df: DataFrame,
        receipts_df: DataFrame,
        rules: Rules,
        num_buckets: int,
        keeps_matches: bool = True,
    ) -> "Cascade":
        """Stage the matching inputs produced by ``batch_lines`` and ``receipt_lines`` and build a cascade."""
        return cls(
            Records.of(lines_df, receipts_df).staged(num_buckets), rules, keeps_matches
        )

    @property
    def lines(self) -> DataFrame:
        return self.records.lines

    @property
    def receipts(self) -> DataFrame:
        return self.records.receipts

    @cached_property
    def crowded(self) -> HotKeys:
        return find_hot_references(self.lines, self.receipts)

    @cached_property
    def _still_crowded(self) -> HotKeys:
        return find_hot_references_prefiltered(self.open_after_exact, self.receipts)

    @cached_property
    def _after_exact(self) -> DataFrame:
        """All lines, each with its exact match if it has one."""
        linked_df = exact.linked_lines(self.records, self.rules)
        return with_status(
            stage(linked_df, "linked-lines", **ZSTD_OPTIONS)
            if self.keeps_matches
            else linked_df
        )

    @cached_property
    def _unsettled(self) -> DataFrame:
        unsettled_df = self._after_exact.where(~has_status(Status.MATCH)).select(
            *self.lines.columns, "match_status"
        )
        return stage(unsettled_df, "unsettled-lines", **ZSTD_OPTIONS)

    @cached_property
    def cancellations(self) -> fees.Cancellations:
        return fees.Cancellations.among(
            self.open_after_exact, self.receipts, self.rules, self._still_crowded
        )

    @cached_property
    def _after_fees(self) -> DataFrame:
        return stage(self.cancellations.first_links(), "fee-lines", **ZSTD_OPTIONS)

    @cached_property
    def _after_variance(self) -> DataFrame:
        """One row per line without an exact match, with its fee or variance match if it has one."""
        matches_df = variance.matches(
            self.open_after_fees, self.receipts, self.rules, self._still_crowded
        )
        link_columns = (*EVIDENCE_COLUMNS, "match_rule")
        links_df = stage(
            matches_df.select(
                LINE_ID, F.struct(*link_columns).alias("by_variance"), "variance_amount"
            ),
            "variances",
        )
        joined_df = sparse_join(self._after_fees, links_df, [LINE_ID], "left")
        linked_df = joined_df.withColumns(
            {name: F.coalesce(name, f"by_variance.{name}") for name in link_columns}
        )
        return stage(
            with_status(linked_df.drop("by_variance")), "variance-lines", **ZSTD_OPTIONS
        )

    def _beside_variance(self, cancellation_df: DataFrame, label: str) -> DataFrame:
        """Stage a cancellation result concurrently with variance matching, since the two are independent."""
        tasks = [lambda: stage(cancellation_df, label), lambda: self._after_variance]
        return run_concurrently(self.lines.sparkSession, tasks)[0]

    # Candidates, matches and unmatched lines for each stage

    @property
    def exact_candidates(self) -> DataFrame:
        return exact.candidates(self.lines, self.receipts, self.rules, self.crowded)

    @property
    def exactly_matched(self) -> DataFrame:
        return self._after_exact.where(has_status(*Status.LINKED))

    @cached_property
    def open_after_exact(self) -> DataFrame:
        return self._unsettled.where(is_open()).select(*self.lines.columns)

    @cached_property
    def fee_pairs(self) -> DataFrame:
        return self.cancellations.pairs()

    @cached_property
    def open_after_fees(self) -> DataFrame:
        return self._after_fees.where(F.isnull("match_rule")).select(
            *self.lines.columns
        )

    @property
    def variance_candidates(self) -> DataFrame:
        return variance.candidates(
            self.open_after_fees, self.receipts, self.rules, self._still_crowded
        )

    @property
    def open_lines(self) -> DataFrame:
        """Lines still unmatched after all stages, with their primary reference and status."""
        unmatched_df = with_routing(self._after_variance.where(is_open()))
        return unmatched_df.select(
            *self.lines.columns, "primary_reference", "match_status"
        )

    @property
    def unsettled_lines(self) -> DataFrame:
        """One row per line whose ``match_status`` is not a clean match."""
        unsettled_df = union_all(
            [self._unsettled.where(~is_open()), self._after_variance]
        )
        return unsettled_df.select(*self.lines.columns, "match_status")

    @property
    def receipt_uses(self) -> DataFrame:
        """Linked receipt line ids with ``match_status``, one row for each stage that uses the receipt line."""
        fee_receipts_df = self.cancellations.paired_receipts().select(
            "*", F.lit(Status.CANCELLATION_FEE)
        )
        return self._one_to_one.select(RECEIPT_ID, "match_status").union(
            fee_receipts_df
        )

    # Report inputs covering all links, with cancellation pairs counted rather than materialised

    @cached_property
    def _one_to_one(self) -> DataFrame:
        return self.line_outcomes.where(
            has_status(Status.MATCH, Status.REJECTED, Status.AMOUNT_VARIANCE)
        )

    @cached_property
    def receipt_shares(self) -> DataFrame:
        """Weighted allocations of lines to their ``receipt_ref`` or open queue."""
        target = F.coalesce("receipt_ref", F.lit(Status.CHECK))
        allocations_df = self.cancellations.receipt_shares()
        allocations_df = allocations_df.withColumns(
            {
                "match_status": F.lit(Status.CANCELLATION_FEE),
                "reconciliation_target": target,
            }
        )
        staged_fees_df = self._beside_variance(
            allocations_df.select(*_ALLOCATION_COLUMNS), "fee-shares"
        )
        return (
            self.line_outcomes.where(~has_status(Status.CANCELLATION_FEE))
            .select(*_ALLOCATION_COLUMNS)
            .union(staged_fees_df)
        )

    def receipt_support(self, *group_by: str) -> DataFrame:
        """Return linked line totals per receipt line, stage and optionally batch, as in ``Cancellations.support``."""
        single_line_totals = {"line_count": F.lit(1), "amount": F.col("line_total")}
        fee_totals_df = self.cancellations.support(*group_by).withColumn(
            "match_status", F.lit(Status.CANCELLATION_FEE)
        )
        columns = (
            *EVIDENCE_COLUMNS,
            "market_code",
            *group_by,
            "match_status",
            "line_count",
            "line_total",
            WEIGHT_COLUMN,
            "amount",
        )
        staged_fees_df = self._beside_variance(
            fee_totals_df.select(*columns), "fee-support"
        )
        return (
            self._one_to_one.withColumns(single_line_totals)
            .select(*columns)
            .union(staged_fees_df)
        )

    @property
    def settlement_ties(self) -> DataFrame:
        """Edges between ``payment_batch_id`` and ``receipt_ref`` with the same connectivity as the full set of links."""
        return self._one_to_one.select("payment_batch_id", "receipt_ref").unionByName(
            self.cancellations.ties()
        )

    @property
    def distinct_links(self) -> DataFrame:
        """One row per linked pair of batch line and receipt line."""
        return union_all(
            [self._one_to_one, with_status(self.cancellations.distinct_links())]
        )

    # Results in their output schemas

    @property
    def exact_matches(self) -> DataFrame:
        return select_match_columns(self.exactly_matched)

    @property
    def variance_matches(self) -> DataFrame:
        return select_match_columns(
            self._after_variance.where(has_status(Status.AMOUNT_VARIANCE)),
            "variance_amount",
        )

    @property
    def all_matches(self) -> DataFrame:
        return union_all(
            [self.exact_matches, fees.matches(self.fee_pairs), self.variance_matches]
        )

    @cached_property
    def line_outcomes(self) -> DataFrame:
        """One row per line with its status, queue, lowest receipt line id and weight (its row count in ``outcomes``)."""
        return with_routing(
            union_all([self.exactly_matched, self._after_variance])
        ).fillna({WEIGHT_COLUMN: 1})

    @cached_property
    def outcomes(self) -> DataFrame:
        """Like ``line_outcomes``, but with cancellation lines expanded to one row per pair."""
        open_lines_df = self.cancellations.open_lines
        per_line_df, per_pair_df = run_concurrently(
            open_lines_df.sparkSession,
            [
                lambda: self._after_variance,
                lambda: _stage_linked(open_lines_df, fees.links(self.fee_pairs)),
            ],
        )
        non_fee_df = per_line_df.where(~has_status(Status.CANCELLATION_FEE)).drop(
            WEIGHT_COLUMN
        )
        return with_routing(union_all([self.exactly_matched, per_pair_df, non_fee_df]))


def _stage_linked(lines_df: DataFrame, links_df: DataFrame) -> DataFrame:
    return stage(
        with_status(splittable_join(lines_df, links_df, [LINE_ID])), "linked-lines"
    )
