"""Incremental ingestion of raw exports for the daily job. Each load appends only new rows and parses them once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.jobs.publishing import write_each
from tallymark.operators.rows import empty_dataframe, union_all
from tallymark.operators.staging import stage
from tallymark.parsing import batch_lines, gateway, receipt_lines
from tallymark.plans import scope
from tallymark.sources.schemas import TABLES
from tallymark.sources.tables import EXPORT_TABLES, Exports
from tallymark.sources.versions import Version, VersionedFolder

FACT_TABLES = ("line_facts", "receipt_facts", "mapping_facts")

_DELIVERIES_TABLE = "deliveries"


class IngestionStore:
    """Versioned store of loads. Each load holds the new rows from all three exports and commits atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, location)
        empty_exports = Exports(lambda name: empty_dataframe(spark, TABLES[name]))
        tables = {
            **empty_exports.by_name(),
            **_build_fact_tables(empty_exports),
            _DELIVERIES_TABLE: _fingerprint_deliveries(empty_exports),
        }
        self._schemas = {name: df.schema for name, df in tables.items()}

    def read(self, table: str, loads: Sequence[Version] | None = None) -> DataFrame:
        """Read a raw or fact table from the given loads, or from all loads by default."""
        paths = [
            f"{load.path}/{table}"
            for load in (self.folder.versions() if loads is None else loads)
        ]
        schema = self._schemas[table]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def take_in(self, exports: Exports, run_date: date) -> None:
        """Ingest rows exported up to ``run_date`` that are not already stored.

        Late, redelivered or replaced files can change past export dates, so each date's fingerprint is compared
        with those recorded by earlier loads. Rows are compared only for dates whose fingerprint is new.
        """
        incoming = exports.known_by(run_date)
        new_deliveries = stage(
            _fingerprint_deliveries(incoming).subtract(self.read(_DELIVERIES_TABLE)),
            _DELIVERIES_TABLE,
        )
        changed_dates = new_deliveries.select("source", "export_date").collect()
        if not changed_dates and self.folder.versions():
            return

        def get_new_rows(table: str) -> DataFrame:
            is_changed = F.col("export_date").isin(
                [day for source, day in changed_dates if source == table]
            )
            candidates = incoming.table(table).where(is_changed)
            existing = self.read(table).where(is_changed)
            return candidates if existing.isEmpty() else candidates.exceptAll(existing)

        with self.folder.publish("load") as load_dir:
            raw_tables = write_each(
                self.spark,
                {name: get_new_rows(name) for name in EXPORT_TABLES},
                load_dir,
            )
            write_each(
                self.spark,
                {
                    **_build_fact_tables(Exports(raw_tables.get)),
                    _DELIVERIES_TABLE: new_deliveries,
                },
                load_dir,
            )


def _fingerprint_deliveries(exports: Exports) -> DataFrame:
    """Compute a row count and an order-independent content hash per source and export date."""

    def fingerprint_source(source: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null flag per column to capture their positions.
        content_hash = F.sum(
            F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
        )
        grouped = df.groupBy(F.lit(source).alias("source"), "export_date")
        return grouped.agg(
            F.count("*").alias("row_count"), content_hash.alias("content")
        )

    return union_all(
        fingerprint_source(source, df) for source, df in exports.by_name().items()
    )


def _build_fact_tables(exports: Exports) -> dict[str, DataFrame]:
    """Parse each export for matching and add the link keys that incremental runs use to find affected rows."""
    facts = (
        scope.with_line_link_keys(
            batch_lines.parse_for_matching(exports.payment_batches)
        ),
        scope.with_receipt_link_keys(receipt_lines.stated_facts(exports.receipts)),
        scope.with_mapping_link_keys(
            gateway.get_token_mappings(exports.gateway_mapping)
        ),
    )
    return dict(zip(FACT_TABLES, facts))
