"""Reconcile a set of exports using a set of matching rules."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.matching.outcomes import (
    ROUTING_COLUMNS,
    build_reconciled_lines,
    compute_batch_totals,
    with_batch_total,
    with_routing,
)
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.joins import splittable_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.staging import estimate_bucket_count, stage, stage_cobucketed
from tallymark.parsing import batch_lines, receipt_lines
from tallymark.plans.cascade import Cascade
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports


def stage_lines(exports: Exports) -> DataFrame:
    """Parse the batch lines and stage them as a narrow table."""
    return stage(batch_lines.parse_for_matching(exports.payment_batches), "lines")


def stage_receipts(exports: Exports, *detail_columns: str) -> DataFrame:
    """Parse and resolve the receipt lines and stage them as a narrow table that includes ``detail_columns``."""
    unresolved_df = receipt_lines.stated_facts(exports.receipts, *detail_columns)
    return stage(
        receipt_lines.resolve_for_matching(unresolved_df, exports.gateway_mapping),
        "receipts",
    )


def stage_facts(exports: Exports, *receipt_detail_columns: str) -> list[DataFrame]:
    """Stage batch lines and receipt lines concurrently and return them in that order."""
    tasks = [
        lambda: stage_lines(exports),
        lambda: stage_receipts(exports, *receipt_detail_columns),
    ]
    return run_concurrently(exports.spark, tasks)


@dataclass(frozen=True)
class Reconciliation:
    """A reconciliation run. Reuse an instance to build multiple reports from one parsing and matching pass."""

    exports: Exports
    rules: Rules

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Reconciliation":
        return cls(
            Exports.from_folder(spark, data_dir), Rules.from_folder(spark, data_dir)
        )

    @cached_property
    def buckets(self) -> int:
        """The number of buckets for staged results with a row per line or receipt line."""
        return estimate_bucket_count(
            self.exports.payment_batches, self.exports.receipts
        )

    @cached_property
    def cascade(self) -> Cascade:
        exports = self.exports
        receipts_df = receipt_lines.resolve_for_matching(
            receipt_lines.stated_facts(exports.receipts), exports.gateway_mapping
        )
        return Cascade.over(
            batch_lines.parse_for_matching(exports.payment_batches),
            receipts_df,
            self.rules,
            self.buckets,
        )

    @property
    def receipts(self) -> DataFrame:
        return self.cascade.receipts

    @property
    def outcomes(self) -> DataFrame:
        """The reconciled lines without detail columns or the batch total."""
        return self.cascade.outcomes

    @cached_property
    def reconciled_lines(self) -> DataFrame:
        outcomes_df = self.outcomes
        raw_df = self.exports.payment_batches
        batch_totals_df = compute_batch_totals(self.cascade.line_outcomes)
        if self.cascade.cancellations.are_prolific:
            return build_reconciled_lines(
                with_batch_total(outcomes_df, batch_totals_df), raw_df
            )
        # Shuffle only the ids for the batch total join. Wide rows use a bucketed join on line id, with routing added after.
        totals_by_line_df = with_batch_total(
            self.cascade.lines, batch_totals_df
        ).select(LINE_ID, "payment_batch_total")
        raw_df = raw_df.select(
            LINE_ID, "market_code", "channel_type", *batch_lines.DETAIL_COLUMNS
        )
        outcomes_df, totals_by_line_df, raw_df = self.stage_by(
            LINE_ID,
            outcomes=outcomes_df.drop(*ROUTING_COLUMNS),
            totals=totals_by_line_df,
            texts=raw_df,
        )
        return build_reconciled_lines(
            with_routing(outcomes_df.join(totals_by_line_df, LINE_ID, "left")),
            raw_df,
            has_hot_lines=False,
        )

    def stage_by(self, id_column: str, **named_dfs: DataFrame) -> list[DataFrame]:
        """Stage DataFrames bucketed by ``id_column`` for shuffle-free joins and grouping. Keywords are staging labels."""
        return stage_cobucketed([id_column], self.buckets, **named_dfs)

    def as_parsed_lines(self, lines_df: DataFrame) -> DataFrame:
        """Restore the full parsed-layer schema for a subset of the cascade's narrow lines."""
        enriched_df = self.with_line_details(lines_df, *batch_lines.DETAIL_COLUMNS)
        return batch_lines.select_parsed_columns(enriched_df)

    def with_line_details(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join batch line detail columns, which matching drops, back onto ``df`` by line id."""
        return splittable_join(
            df,
            batch_lines.select_details(self.exports.payment_batches, *columns),
            [LINE_ID],
            "left",
        )

    def with_receipt_details(
        self, df: DataFrame, *columns: str, few: bool = False
    ) -> DataFrame:
        """Join receipt line detail columns, which matching drops, back onto ``df`` by receipt line id.

        Set ``few`` if ``df`` references few receipt lines. This filters the details before the shuffle but reads ``df`` twice.
        """
        details_df = receipt_lines.details(self.exports.receipts, *columns)
        lookup_df = (
            KeyFilter.of(df, [RECEIPT_ID]).possible(details_df) if few else details_df
        )
        return splittable_join(df, lookup_df, [RECEIPT_ID], "left")
