"""Upsert late-arriving and corrected lines into a stored receipts table, keyed by receipt line ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.jobs import receipt_files
from tallymark.matching.links import RECEIPT_ID
from tallymark.operators.rows import first_per_group
from tallymark.operators.staging import stage
from tallymark.sources.schemas import RECEIPT_LINE
from tallymark.sources.stored import KeyedTable


class CorrectedReceiptStore:
    """Receipts table that tracks each row's source version, so merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, [RECEIPT_ID])

    def start_from(self, raw_receipts: DataFrame) -> None:
        """Initialise the table with the distinct lines of the raw export. An existing table is left unchanged."""
        lineage_columns = {
            "landed_at": F.lit(None).cast("timestamp_ntz"),
            "record_id": F.lit(None).cast("bigint"),
            "merge_action": F.lit("UNCHANGED"),
        }
        self.table.upsert(
            raw_receipts.select(*RECEIPT_LINE.names)
            .distinct()
            .withColumns(lineage_columns),
            version=0,
        )

    def merge(self, file_lines: DataFrame) -> None:
        """Upsert the latest valid version of each line, unless the same or a newer version is already stored."""
        valid = (
            receipt_files.validate_lines(file_lines)
            .where(receipt_files.is_loaded())
            .drop("line_text")
        )
        latest = stage(
            first_per_group(
                valid, [RECEIPT_ID], [F.desc("landed_at"), F.desc("record_id")]
            ),
            "versions",
        )

        version = F.struct("landed_at", "record_id")
        content = F.struct(*RECEIPT_LINE.names)
        corrected = self.table.read().where(F.isnotnull("record_id"))
        originals = self.table.read(before=1).join(latest, RECEIPT_ID, "left_semi")
        joined = latest.join(
            corrected.select(RECEIPT_ID, version.alias("stored_version")),
            RECEIPT_ID,
            "left",
        )
        joined = joined.join(
            originals.select(RECEIPT_ID, content.alias("original")), RECEIPT_ID, "left"
        )
        original = F.col("original")
        action = (
            F.when(original.isNull(), "INSERTED")
            .when(content == original, "UNCHANGED")
            .otherwise("UPDATED")
        )
        updates = joined.where(
            F.isnull("stored_version") | (version > F.col("stored_version"))
        )
        self.table.upsert(updates.withColumn("merge_action", action))

    def read(self) -> DataFrame:
        """Return all lines with their source ``record_id`` and their ``merge_action`` relative to the raw export."""
        return self.table.read().drop("landed_at")
