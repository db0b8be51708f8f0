"""Build the operational reports for a reconciliation run."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymark.matching.links import RECEIPT_ID
from tallymark.operators.key_filters import KeyFilter
from tallymark.parsing import receipt_lines
from tallymark.plans.reconciliation import Reconciliation
from tallymark.reports import batches, receipts


@dataclass(frozen=True)
class Reports:
    """Lazy DataFrames over the staged cascade. Spark prunes any columns a consumer doesn't select."""

    reconciliation: Reconciliation

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Reports":
        return cls(Reconciliation.from_folder(spark, data_dir))

    @cached_property
    def batch_summary(self) -> DataFrame:
        return batches.summary(self.reconciliation.cascade.receipt_shares)

    @cached_property
    def batch_split(self) -> DataFrame:
        return batches.split(self.reconciliation.cascade.receipt_shares)

    @cached_property
    def batch_support(self) -> DataFrame:
        return self.reconciliation.cascade.receipt_support("payment_batch_id")

    @cached_property
    def receipt_lines(self) -> DataFrame:
        lines_df = self.reconciliation.receipts.drop(
            "gateway_token", "chargeback_target_ref"
        )
        return self.with_links_and_details(
            lines_df, *receipt_lines.DETAIL_COLUMNS
        ).select(*receipts.RECONCILED_COLUMNS)

    def with_links_and_details(
        self, lines_df: DataFrame, *detail_columns: str
    ) -> DataFrame:
        """Join receipt lines to their batch links and ``detail_columns``, bucketing all three by receipt line id."""
        lines_df, links_df, details_df = self.reconciliation.stage_by(
            RECEIPT_ID,
            receipt_lines=lines_df,
            support=self.batch_support.select(
                RECEIPT_ID, "payment_batch_id", "match_status", "line_count", "amount"
            ),
            texts=receipt_lines.normalise(self.reconciliation.exports.receipts).select(
                RECEIPT_ID, *detail_columns
            ),
        )
        return receipts.with_links(lines_df, links_df).join(
            details_df.distinct(), RECEIPT_ID, "left"
        )

    @cached_property
    def exceptional_receipts(self) -> DataFrame:
        """Resolved receipt lines that are chargebacks or rejected, with all detail columns."""
        exceptions_df = self.reconciliation.receipts.where(
            receipt_lines.is_chargeback() | receipt_lines.is_rejected()
        )
        raw_df = KeyFilter.of(exceptions_df, [RECEIPT_ID]).possible(
            self.reconciliation.exports.receipts
        )
        details_df = receipt_lines.normalise(raw_df).select(
            RECEIPT_ID, *receipt_lines.DETAIL_COLUMNS
        )
        return exceptions_df.join(details_df.distinct(), RECEIPT_ID, "left")

    @cached_property
    def receipt_targets(self) -> DataFrame:
        return receipts.get_batch_links(
            self.reconciliation.receipts, self.batch_support
        )

    @cached_property
    def unlinked_receipts(self) -> DataFrame:
        return receipts.filter_unlinked(
            self.reconciliation.receipts, self.reconciliation.cascade.receipt_uses
        )

    @cached_property
    def receipt_summary(self) -> DataFrame:
        return receipts.summary(self.reconciliation.receipts, self.receipt_targets)

    @cached_property
    def receipt_split(self) -> DataFrame:
        return receipts.split(self.receipt_targets, self.unlinked_receipts)
