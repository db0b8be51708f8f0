"""Streaming gateway token resolution for online receipts. Receipts and mappings may arrive in either order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.matching.links import RECEIPT_ID
from tallymark.operators.joins import splittable_join
from tallymark.operators.key_sets import KeySet
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.parsing import gateway, receipt_lines
from tallymark.parsing.gateway import TOKEN_KEY
from tallymark.sources.stored import AppendOnlyTable, KeyedTable
from tallymark.streaming.runtime import ExportStream

_LINE_COLUMNS = (
    RECEIPT_ID,
    "receipt_ref",
    "market_code",
    "gateway_token",
    "gross_amount",
    "export_date",
)
_ENTRY_COLUMNS = (*TOKEN_KEY, "merchant_reference", "export_date")


class GatewayResolutionStream(ExportStream):
    """Stores lines on arrival and upserts them once resolved, since a stream-stream outer join needs a watermark."""

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        super().__init__(spark, data_dir, location)
        self.entries = AppendOnlyTable(spark, f"{location}/mapping_entries")
        self.resolutions = KeyedTable(spark, f"{location}/resolutions", [RECEIPT_ID])

    def arrivals(self) -> DataFrame:
        lines = receipt_lines.normalise(self.source("raw_receipts"))
        lines = lines.where(receipt_lines.is_online() & F.isnotnull("gateway_token"))
        entries = gateway.filter_valid_entries(
            self.source("raw_gateway_reference_mapping")
        )
        return union_all(
            [lines.select(*_LINE_COLUMNS), entries.select(*_ENTRY_COLUMNS)]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Resolve new lines, and reprocess stored lines whose token has a new mapping entry."""
        new_entries = self.entries.append(
            batch_df.where(F.isnull(RECEIPT_ID)).select(*_ENTRY_COLUMNS), batch_id
        )
        lines = batch_df.where(F.isnotnull(RECEIPT_ID)).select(*_LINE_COLUMNS)
        entries = self.entries.read()
        if self.resolutions.exists(before=batch_id):
            affected_lines = self.resolutions.read(
                before=batch_id, only=KeySet.of(new_entries, TOKEN_KEY)
            )
            lines = stage(
                lines.unionByName(affected_lines.select(*_LINE_COLUMNS)),
                "lines-to-resolve",
            )
            entries = KeySet.of(lines, TOKEN_KEY).restrict(entries)
        resolved = splittable_join(
            lines.distinct(), gateway.get_first_export_dates(entries), TOKEN_KEY, "left"
        )
        self.resolutions.upsert(resolved, batch_id)

    def result(self) -> DataFrame:
        resolved_on = F.when(
            F.isnotnull("reservation_ref"),
            F.greatest("export_date", "mapping_export_date"),
        )
        return self.resolutions.read().select(
            RECEIPT_ID,
            "reservation_ref",
            "receipt_ref",
            "market_code",
            "gateway_token",
            "gross_amount",
            resolved_on.alias("resolved_on"),
            F.datediff(resolved_on, "export_date").alias("wait_days"),
        )
