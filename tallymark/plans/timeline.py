"""Point-in-time replay of the reconciliation as of earlier dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.matching.records import Records
from tallymark.operators.staging import estimate_bucket_count
from tallymark.parsing import batch_lines, receipt_lines
from tallymark.plans.cascade import Cascade
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports


class Timeline:
    """Parses, resolves and stages the exports once, retaining export dates to support multiple cut-off dates."""

    def __init__(self, exports: Exports, rules: Rules):
        self.exports = exports
        self.rules = rules
        lines_df = batch_lines.parse_for_matching(
            exports.payment_batches, "export_date"
        )
        receipts_df = receipt_lines.build_matching_history(
            exports.receipts, exports.gateway_mapping
        )
        self._records = Records.of(lines_df, receipts_df).staged(
            estimate_bucket_count(exports.payment_batches, exports.receipts)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Timeline":
        return cls(
            Exports.from_folder(spark, data_dir), Rules.from_folder(spark, data_dir)
        )

    def mapping_at(self, cutoff: date) -> DataFrame:
        return _filter_as_of(self.exports.gateway_mapping, cutoff)

    def cascade_at(self, cutoff: date, keeps_matches: bool = True) -> Cascade:
        """Return the matching cascade for data exported on or before ``cutoff``."""
        is_valid_at_cutoff = (F.col("export_date") <= cutoff) & (
            F.isnull("until") | (F.col("until") > cutoff)
        )
        return Cascade(
            self._records.where(is_valid_at_cutoff, "export_date", "until"),
            self.rules,
            keeps_matches,
        )


def _filter_as_of(df: DataFrame, cutoff: date) -> DataFrame:
    return df.where(F.col("export_date") <= cutoff).drop("export_date")
