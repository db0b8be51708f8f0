"""Entry points for jobs that read from a data directory and write to storage.

Each takes an output ``location``. If it is omitted, the job writes to scratch space as a dry run.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.jobs import adjustments, receipt_files
from tallymark.jobs.daily import DailyReconciliationJob
from tallymark.jobs.escalations import EscalationRegister, Thresholds
from tallymark.jobs.mapping_updates import MappingStore
from tallymark.jobs.receipt_corrections import CorrectedReceiptStore
from tallymark.jobs.workspace import Workspace
from tallymark.operators.staging import new_scratch_path
from tallymark.period import AS_OF, MONTH_ENDS, PREVIOUS_CLOSE
from tallymark.plans.reconciliation import Reconciliation
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports, read_table

# The last two days before the close, then a catch-up run for all remaining data.
CLOSING_RUNS = (AS_OF - timedelta(days=2), AS_OF - timedelta(days=1), date.max)
# Publication cutoffs: the previous close, then all available data.
CLOSING_PUBLICATIONS = (PREVIOUS_CLOSE, date.max)


def analyst_snapshot(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the analyst workspace datasets and return the headline metrics for each channel scope."""
    run = Reconciliation.from_folder(spark, data_dir)
    return Workspace.publish_snapshot(
        run, location or new_scratch_path(spark, "workspace")
    ).headline()


def daily_reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_dates: Sequence[date] = CLOSING_RUNS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the daily job for each date in order, and return the last run's summary by source and status.

    Open lines are aged relative to the run date. A ``date.max`` run ingests all remaining data and uses ``as_of``.
    """
    job = DailyReconciliationJob(
        spark,
        location or new_scratch_path(spark, "daily"),
        Rules.from_folder(spark, data_dir),
    )
    exports = Exports.from_folder(spark, data_dir)
    notes = read_table(spark, data_dir, "review_notes")
    for run_date in run_dates:
        job.run(exports, notes, run_date, as_of if run_date == date.max else None)
    return job.published("summary")


def escalation_register(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_dates: Sequence[date] = MONTH_ENDS[1:],
    materiality: Decimal = Decimal("1000.00"),
    review_days: int = 60,
    escalate_from: int = 2,
    rounding: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Evaluate all six escalation triggers for each date in order, and return the register including cleared items."""
    register = EscalationRegister(
        spark, location or new_scratch_path(spark, "escalations")
    )
    exports = Exports.from_folder(spark, data_dir)
    rules = Rules.from_folder(spark, data_dir)
    for run_date in run_dates:
        register.run(
            exports,
            rules,
            run_date,
            Thresholds(materiality, review_days, escalate_from, rounding),
        )
    return register.read()


def load_receipt_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the follow-up receipt files into a typed table, and quarantine invalid lines with a rejection reason."""
    file_lines = read_table(spark, data_dir, "receipt_file_lines")
    return receipt_files.load(
        file_lines, location or new_scratch_path(spark, "receipt-files")
    )


def merge_receipt_corrections(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected receipt lines into the stored receipts table, and return that table."""
    store = CorrectedReceiptStore(
        spark, location or new_scratch_path(spark, "receipts")
    )
    store.start_from(read_table(spark, data_dir, "raw_receipts"))
    store.merge(read_table(spark, data_dir, "receipt_file_lines"))
    return store.read()


def apply_mapping_updates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert approved token corrections into the stored gateway mapping, and return that mapping."""
    store = MappingStore(spark, location or new_scratch_path(spark, "mapping"))
    store.start_from(read_table(spark, data_dir, "raw_gateway_reference_mapping"))
    store.apply(read_table(spark, data_dir, "mapping_updates"))
    return store.read()


def apply_operational_adjustments(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    adjustment_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply any submitted write-offs, reversals and corrections to the open balances.

    Adjustments are read from the ``operational_adjustments`` table and the CSV files in ``adjustment_dir``.
    """
    open_lines = Reconciliation.from_folder(spark, data_dir).cascade.open_lines
    raw_adjustments = adjustments.read_adjustments(spark, data_dir, adjustment_dir)
    return adjustments.publish(
        open_lines,
        raw_adjustments,
        as_of,
        location or new_scratch_path(spark, "balances"),
    )
