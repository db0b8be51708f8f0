"""Registry of a reconciliation run's results, keyed by published name."""

from collections.abc import Callable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.weights import WEIGHT_COLUMN, weighted_count
from tallymark.operators.rows import union_all
from tallymark.parsing import batch_lines, keys, receipt_lines
from tallymark.period import AS_OF
from tallymark.plans.reconciliation import Reconciliation
from tallymark.plans.reports import Reports
from tallymark.reports import bi, receipts

RUNTIME_SUMMARY = "reconciliation_runtime_summary"

OPERATIONAL_RESULTS = (
    "reconciled_payment_batch_lines",
    "reconciled_receipt_lines",
    "reconciliation_by_payment_batch",
    "payment_batch_receipt_summary",
    "reconciliation_by_receipt",
    "receipt_payment_batch_summary",
    "receipt_exception_classification",
)
_COUNTED_RESULTS = (
    "reconciliation_by_payment_batch",
    "reconciliation_by_receipt",
    "receipt_exception_classification",
)
_COUNT_COLUMNS = ("object_name", "row_count")


class Layers(Mapping[str, DataFrame]):
    """Maps published result names to DataFrames. Matching runs once, eagerly; each query plan is built on lookup.

    Results in ``stored`` are reused instead of recomputed, including by downstream results.
    """

    def __init__(
        self,
        run: Reconciliation,
        as_of: date = AS_OF,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        exports = run.exports
        outcomes_df = run.cascade.line_outcomes
        reports = Reports(run)
        self._stored = stored or {}
        self._plans: dict[str, Callable[[], DataFrame]] = {
            "parsed_payment_batch_lines": lambda: batch_lines.parse(
                exports.payment_batches
            ),
            "parsed_receipt_lines": lambda: receipt_lines.parse(
                exports.receipts, exports.gateway_mapping
            ),
            "payment_batch_keys": lambda: keys.with_batch_line_keys(
                self["parsed_payment_batch_lines"]
            ),
            "receipt_keys": lambda: keys.with_receipt_line_keys(
                self["parsed_receipt_lines"]
            ),
            "all_reconciliation_matches": lambda: run.cascade.all_matches,
            "reconciled_payment_batch_lines": lambda: run.reconciled_lines,
            "reconciled_receipt_lines": lambda: reports.receipt_lines,
            "receipt_payment_batch_targets": lambda: reports.receipt_targets,
            "reconciliation_by_payment_batch": lambda: reports.batch_summary,
            "payment_batch_receipt_summary": lambda: reports.batch_split,
            "reconciliation_by_receipt": lambda: reports.receipt_summary,
            "receipt_payment_batch_summary": lambda: reports.receipt_split,
            "receipt_exception_classification": lambda: receipts.filter_exceptions(
                self._stored["parsed_receipt_lines"]
                if "parsed_receipt_lines" in self._stored
                else reports.exceptional_receipts
            ),
            "bi_payment_batch_enriched": lambda: bi.enrich_lines(
                self["reconciled_payment_batch_lines"], as_of
            ),
            "bi_reconciliation_daily_kpis": lambda: bi.compute_daily_kpis(outcomes_df),
            "bi_exception_backlog": lambda: bi.exception_backlog(outcomes_df),
            "bi_channel_health": lambda: bi.channel_health(outcomes_df),
            "bi_aging_exposure": lambda: bi.aging_exposure(outcomes_df, as_of),
            "bi_receipt_exception_summary": lambda: bi.summarise_exceptions(
                self["receipt_exception_classification"]
            ),
            RUNTIME_SUMMARY: lambda: _count_rows(
                payment_batch_lines=self._stored.get(
                    "payment_batch_keys", run.cascade.lines
                ),
                receipt_lines=self._stored.get("receipt_keys", run.receipts),
                reconciled_payment_batch_lines=self._stored.get(
                    "reconciled_payment_batch_lines", outcomes_df
                ),
                **{name: self[name] for name in _COUNTED_RESULTS},
            ),
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored[name] if name in self._stored else self._plans[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)


def _count_rows(**named_dfs: DataFrame) -> DataFrame:
    return union_all(
        df.agg(
            F.lit(name),
            weighted_count() if WEIGHT_COLUMN in df.columns else F.count("*"),
        ).toDF(*_COUNT_COLUMNS)
        for name, df in named_dfs.items()
    )
