"""Analyst workspace datasets, published once and served with scope filtering, sorting and lookup by ID."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.labels import CHANNEL_LABELS
from tallymark.functions.ordering import nulls_last
from tallymark.jobs.publishing import write_each
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.plans.layers import OPERATIONAL_RESULTS, RUNTIME_SUMMARY, Layers
from tallymark.plans.reconciliation import Reconciliation
from tallymark.reports import analyst, kpis
from tallymark.sources.catalog import Dataset
from tallymark.sources.versions import VersionedFolder

SERVING_SORT_KEYS = {
    "reconciliation_by_payment_batch": ("transaction_date", "payment_batch_id"),
    "reconciled_payment_batch_lines": ("transaction_date", "payment_batch_id", LINE_ID),
    "payment_batch_receipt_summary": (
        "transaction_date",
        "payment_batch_id",
        "reconciliation_target",
    ),
    "reconciliation_by_receipt": ("transaction_date", "receipt_ref"),
    "reconciled_receipt_lines": ("transaction_date", "receipt_ref", RECEIPT_ID),
    "receipt_payment_batch_summary": (
        "transaction_date",
        "receipt_ref",
        "payment_batch_id",
    ),
    "receipt_exception_classification": ("transaction_date", "receipt_ref", RECEIPT_ID),
    "raw_payment_batches": ("transaction_date", "payment_batch_id", LINE_ID),
    "raw_receipts": ("transaction_date", "receipt_ref", RECEIPT_ID),
    "raw_gateway_reference_mapping": ("transaction_date", "gateway_token"),
    RUNTIME_SUMMARY: ("object_name",),
}

_BATCH_DATASETS = (
    "reconciliation_by_payment_batch",
    "payment_batch_receipt_summary",
    "reconciled_payment_batch_lines",
)
_RECEIPT_DATASETS = (
    "reconciliation_by_receipt",
    "receipt_payment_batch_summary",
    "reconciled_receipt_lines",
)


@dataclass(frozen=True)
class DrillDown:
    """Detail view of a batch or receipt: overview, breakdown with a total row, numbered lines and text summary."""

    overview: DataFrame
    breakdown: DataFrame
    lines: DataFrame
    sentence: DataFrame


@dataclass(frozen=True)
class Workspace:
    """Common query interface over datasets from a live run, a snapshot or the warehouse."""

    datasets: Mapping[str, DataFrame]

    @classmethod
    def live(cls, run: Reconciliation) -> "Workspace":
        layers = Layers(run)
        return cls(
            run.exports.by_name()
            | {name: layers[name] for name in (*OPERATIONAL_RESULTS, RUNTIME_SUMMARY)}
        )

    @classmethod
    def from_warehouse(cls, dataset: Dataset) -> "Workspace":
        return cls({name: dataset.table(name) for name in SERVING_SORT_KEYS})

    @classmethod
    def from_snapshot(cls, spark: SparkSession, location: str) -> "Workspace":
        folder = VersionedFolder(spark, location).current()
        return cls(
            {name: spark.read.parquet(f"{folder}/{name}") for name in SERVING_SORT_KEYS}
        )

    @classmethod
    def publish_snapshot(cls, run: Reconciliation, location: str) -> "Workspace":
        """Replace the current snapshot with the run's datasets and return a workspace backed by the new snapshot."""
        spark = run.exports.spark
        live_datasets = cls.live(run).datasets
        with VersionedFolder(spark, location).publish() as folder:
            stored = write_each(
                spark,
                live_datasets,
                folder,
                [name for name in live_datasets if name != RUNTIME_SUMMARY],
            )
            stored |= write_each(
                spark, Layers(run, stored=stored), folder, [RUNTIME_SUMMARY]
            )
        return cls(stored)

    def scoped(self, scope: str) -> "Workspace":
        """Filter the workspace to one of ``kpis.SCOPES``, using each dataset's own channel column."""
        if scope not in kpis.SCOPES:
            raise ValueError(
                f"The scope is one of {', '.join(kpis.SCOPES)}, not {scope!r}."
            )
        if scope == kpis.ALL_CHANNELS:
            return self
        channel = next(code for code, name in CHANNEL_LABELS.items() if name == scope)
        filtered_datasets = {
            name: df.where(F.col(analyst.channel_column(df)) == channel)
            for name, df in self.datasets.items()
            if name != RUNTIME_SUMMARY
        }
        return Workspace({**self.datasets, **filtered_datasets})

    def dataset(self, name: str) -> DataFrame:
        """Return a dataset ordered by its serving sort keys, with nulls last."""
        return self.datasets[name].orderBy(*nulls_last(*SERVING_SORT_KEYS[name]))

    def evidence(self, source: str) -> DataFrame:
        return analyst.select_source_evidence(self.dataset(source))

    def headline(self) -> DataFrame:
        return kpis.compute_kpis_by_scope(
            self.datasets["reconciliation_by_payment_batch"],
            self.datasets["reconciliation_by_receipt"],
            self.datasets["reconciled_payment_batch_lines"],
        )

    def batch_overview(self) -> DataFrame:
        return analyst.batch_overview(self.dataset("reconciliation_by_payment_batch"))

    def receipt_overview(self) -> DataFrame:
        return analyst.receipt_overview(self.dataset("reconciliation_by_receipt"))

    def batch(self, payment_batch_id: str) -> DrillDown:
        summary, breakdown, lines = self._rows_with(
            "payment_batch_id", payment_batch_id, _BATCH_DATASETS
        )
        return DrillDown(
            overview=analyst.batch_overview(summary),
            breakdown=analyst.build_batch_breakdown(breakdown).orderBy(
                "is_total", "target"
            ),
            lines=analyst.batch_line_detail(analyst.number_batch_lines(lines)).orderBy(
                "line_number"
            ),
            sentence=analyst.describe_batch_distribution(breakdown, summary),
        )

    def receipt(self, receipt_ref: str) -> DrillDown:
        summary, breakdown, lines = self._rows_with(
            "receipt_ref", receipt_ref, _RECEIPT_DATASETS
        )
        return DrillDown(
            overview=analyst.receipt_overview(summary),
            breakdown=analyst.build_receipt_breakdown(breakdown).orderBy(
                "is_total", "target"
            ),
            lines=analyst.receipt_line_detail(
                analyst.number_receipt_lines(lines)
            ).orderBy("line_number"),
            sentence=analyst.describe_receipt_distribution(breakdown, summary),
        )

    def _rows_with(
        self, column: str, value: str, dataset_names: Sequence[str]
    ) -> list[DataFrame]:
        return [
            self.datasets[name].where(F.col(column) == value) for name in dataset_names
        ]
