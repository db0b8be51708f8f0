"""Daily incremental job: ingest new exports, rematch the affected rows and publish the work queues."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.controls.open_items import aging_queue
from tallymark.functions.money import total, sum_or_zero
from tallymark.jobs.intake import FACT_TABLES, IngestionStore
from tallymark.jobs.publishing import write_each
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.matching.outcomes import (
    build_reconciled_lines,
    is_open,
    with_batch_total,
)
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.key_filters import drop_sparse_duplicates
from tallymark.operators.key_sets import KeySet
from tallymark.operators.rows import union_all
from tallymark.operators.staging import estimate_bucket_count, scratch_scope, stage
from tallymark.parsing import receipt_lines
from tallymark.plans.cascade import Cascade
from tallymark.plans.scope import LINK_KEYS, Scope
from tallymark.reports import receipts
from tallymark.sources.rules import Rules
from tallymark.sources.stored import KeyedTable
from tallymark.sources.tables import Exports
from tallymark.sources.versions import Version, VersionedFolder
from tallymark.vocabulary import Queue, Status


class MissingEvidenceError(RuntimeError):
    """Raised when a line is marked ready for allocation without a supporting receipt."""


class DailyReconciliationJob:
    """Incrementally update a stored reconciliation. The result equals a full reconciliation of all loads.

    Each step commits independently and is skipped once complete, so runs are idempotent and restartable.
    Results are stored per rule set: the first run with new rules reprocesses all loads.
    """

    def __init__(self, spark: SparkSession, location: str, rules: Rules):
        self.spark = spark
        self.rules = rules
        self.intake = IngestionStore(spark, f"{location}/loads")
        results_dir = f"{location}/results/{rules.fingerprint()}"
        self.outcomes = KeyedTable(spark, f"{results_dir}/lines", [LINE_ID])
        self.receipt_lines = KeyedTable(
            spark, f"{results_dir}/receipt_lines", [RECEIPT_ID]
        )
        self.batches = KeyedTable(spark, f"{results_dir}/batches", ["payment_batch_id"])
        self.publications = VersionedFolder(spark, f"{location}/published")

    def run(
        self,
        exports: Exports,
        notes: DataFrame,
        run_date: date,
        as_of: date | None = None,
    ) -> DataFrame:
        """Ingest and reconcile exports up to ``run_date``, and return the summary by source and status.

        Open lines are aged relative to ``as_of``, which defaults to ``run_date``.
        """
        with scratch_scope(self.spark):
            self.intake.take_in(exports, run_date)
            self._reconcile_pending_loads()
            self._confirm_evidence()
            return self._publish(notes, as_of or run_date)["summary"]

    def reconciled_lines(self) -> DataFrame:
        """Return the lines in the published schema. Batch totals change with any line, so are stored separately."""
        lines_with_totals = with_batch_total(self.outcomes.read(), self.batches.read())
        return build_reconciled_lines(
            lines_with_totals, self.intake.read("raw_payment_batches")
        )

    def published(self, name: str) -> DataFrame:
        """Read the latest ``allocatable_batches``, ``aging_queue``, ``exception_review_queue`` or ``summary``."""
        return self.spark.read.parquet(f"{self.publications.current()}/{name}")

    def _reconcile_pending_loads(self) -> None:
        loads = self.intake.folder.versions()
        # Batch metrics are committed last, so their version marks the last fully processed load.
        first_pending = self.batches.folder.next_number()
        pending = [load for load in loads if load.number >= first_pending]
        if not pending:
            return
        scope = (
            Scope()
            if pending == loads
            else Scope.around(self._handles(pending), self._handles(loads))
        )
        cascade = self._cascade(scope)
        results = {
            self.outcomes: cascade.outcomes,
            self.receipt_lines: receipts.with_links(
                cascade.receipts, cascade.receipt_support("payment_batch_id")
            ),
        }
        run_concurrently(
            self.spark,
            [
                partial(table.merge, df, loads[-1].number)
                for table, df in results.items()
            ],
        )
        affected_batches = (
            None if pending == loads else KeySet.of(cascade.lines, self.batches.key)
        )
        self.batches.upsert(
            _aggregate_batch_metrics(self.outcomes.read(only=affected_batches)),
            loads[-1].number,
        )

    def _handles(self, loads: list[Version]) -> DataFrame:
        return union_all(
            self.intake.read(table, loads).select(LINK_KEYS) for table in FACT_TABLES
        )

    def _cascade(self, scope: Scope) -> Cascade:
        """Build the matching cascade for ``scope``, deduplicating rows that appear in multiple loads."""
        lines, receipt_facts, mapping = (
            scope.restrict(self.intake.read(table)) for table in FACT_TABLES
        )
        resolved = receipt_lines.resolve_for_matching(
            drop_sparse_duplicates(receipt_facts, [RECEIPT_ID]), mapping
        )
        return Cascade.over(
            drop_sparse_duplicates(lines, [LINE_ID]),
            resolved,
            self.rules,
            estimate_bucket_count(lines, receipt_facts),
        )

    def _confirm_evidence(self) -> None:
        ready_lines = self.outcomes.read().where(F.col("workflow_queue") == Queue.READY)
        if (
            invalid_row := ready_lines.where(F.isnull(RECEIPT_ID))
            .select(LINE_ID)
            .first()
        ):
            raise MissingEvidenceError(
                f"Line {invalid_row[LINE_ID]} is ready for allocation without a receipt line."
            )

    def _publish(self, notes: DataFrame, as_of: date) -> dict[str, DataFrame]:
        backlog = stage(
            self.outcomes.read().where(F.col("workflow_queue") != Queue.READY),
            "backlog",
        )
        review_lines = backlog.where(
            F.col("workflow_queue").isin(Queue.REVIEW, Queue.REJECTED)
        )
        raw_lines = KeySet.of(review_lines, [LINE_ID]).restrict(
            self.intake.read("raw_payment_batches")
        )
        batches = self.batches.read()
        tables = {
            "allocatable_batches": batches.where("is_ready").drop(
                "is_ready", "statuses"
            ),
            "aging_queue": aging_queue(backlog.where(is_open()), notes, as_of),
            "exception_review_queue": build_reconciled_lines(
                with_batch_total(review_lines, batches), raw_lines
            ),
            "summary": _build_summary(batches, self.receipt_lines.read()),
        }
        with self.publications.publish() as output_dir:
            return write_each(self.spark, tables, output_dir)


def _aggregate_batch_metrics(outcomes: DataFrame) -> DataFrame:
    """Pre-aggregate the batch metrics used by the published tables to avoid rescanning the lines."""
    status_metrics = outcomes.groupBy(
        "payment_batch_id", F.col("match_status").alias("status")
    ).agg(
        F.min("transaction_date").alias("transaction_date"),
        F.count("*").alias("row_count"),
        F.count(RECEIPT_ID).alias("linked_count"),
        F.sum("line_total").alias("amount"),
        F.count_distinct("receipt_ref").alias("receipts"),
    )
    is_match = F.col("status") == Status.MATCH
    return status_metrics.groupBy("payment_batch_id").agg(
        F.min("transaction_date").alias("transaction_date"),
        F.sum("row_count").alias("line_count"),
        total("amount").alias("payment_batch_total"),
        F.sum(F.when(is_match, F.col("receipts"))).alias("receipt_count"),
        (F.every(is_match) & F.isnotnull("payment_batch_id")).alias("is_ready"),
        F.collect_list(F.struct("status", "row_count", "linked_count", "amount")).alias(
            "statuses"
        ),
    )


def _build_summary(batches: DataFrame, linked_receipts: DataFrame) -> DataFrame:
    """Aggregate row counts, linked counts and amounts for batch lines by status and receipt lines by exception type."""
    is_linked = (F.col("linked_payment_batch_line_count") > 0).cast("int")
    combined = batches.select(
        F.lit("PAYMENT_BATCH").alias("source"), F.inline("statuses")
    ).union(
        linked_receipts.select(
            F.lit("RECEIPT"),
            "receipt_exception_type",
            F.lit(1),
            is_linked,
            "gross_amount",
        )
    )
    counts = (F.sum(name).alias(name) for name in ("row_count", "linked_count"))
    return combined.groupBy("source", "status").agg(
        *counts, sum_or_zero("amount").alias("amount")
    )
