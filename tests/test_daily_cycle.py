import pytest
from pyspark.sql import functions as F

from tallymark.jobs import queries
from tallymark.jobs.daily import DailyReconciliationJob, MissingEvidenceError
from tallymark.jobs.intake import IngestionStore
from tallymark.plans.scope import Scope
from tallymark.sources.rules import STANDARD_RULES, Rules
from tallymark.sources.tables import Exports, read_table
from tests.support.comparison import SampleDataset, assert_results_equal, rows
from tests.support.faults import stopped_before_commit_of
from tests.support.tables import (
    ONLINE,
    Tables,
    day,
    entry,
    make_invoice_ref,
    line,
    receipt,
    res,
    make_token,
)


def test_incremental_runs_match_full_reconciliation(spark, realistic, tmp_path):
    summary = queries.daily_reconciliation_run(spark, realistic.path, str(tmp_path))
    assert_results_equal(summary, realistic.table("daily_reconciliation_run"))

    job = DailyReconciliationJob(spark, str(tmp_path), STANDARD_RULES)
    reconciled = realistic.table("reconciled_payment_batch_lines")
    expected_review_queue = reconciled.filter(
        "workflow_queue IN ('REVIEW', 'REJECTED')"
    )
    assert_results_equal(
        job.intake.read("raw_receipts"), realistic.db.table("raw_receipts")
    )
    assert_results_equal(job.reconciled_lines(), reconciled)
    assert_results_equal(
        job.published("allocatable_batches"), realistic.table("allocatable_batches")
    )
    assert_results_equal(
        job.published("aging_queue"), realistic.table("open_balance_aging_queue")
    )
    assert_results_equal(job.published("exception_review_queue"), expected_review_queue)
    assert (
        0
        < spark.read.parquet(job.outcomes.folder.current()).count()
        < len(reconciled) / 20
    )


def test_late_files_rematch_existing_lines_across_failures_and_reruns(spark, tmp_path):
    initial_tables = Tables(
        [
            line("waits", res(1), channel=ONLINE),
            line("ousted", make_invoice_ref(2)),
            line("far off", f"{make_invoice_ref(3)} {res(3)}"),
        ],
        [
            receipt("unmapped", make_token(1), channel=ONLINE),
            receipt("contested", make_invoice_ref(2)),
            receipt("other", make_invoice_ref(3)),
        ],
    )
    data_dir = initial_tables.write(tmp_path / "data")
    store_dir = str(tmp_path / "store")

    def run_job(rules=STANDARD_RULES) -> DailyReconciliationJob:
        job = DailyReconciliationJob(spark, store_dir, rules)
        job.run(
            Exports.from_folder(spark, data_dir),
            read_table(spark, data_dir, "review_notes"),
            day(1),
        )
        return job

    run_job()
    # Redeliver the first line and add late-arriving records, including some for an export date that is already loaded.
    late_lines = [
        initial_tables.lines[0],
        line("new rival", make_invoice_ref(2)),
        line("unreferenced", None, exported=1),
    ]
    Tables(late_lines, mapping=[entry(make_token(1), 1)]).deliver(tmp_path / "data")
    with stopped_before_commit_of("receipt_lines"):
        run_job()
    run_job()
    job, expected = run_job(), SampleDataset(data_dir)

    assert_results_equal(
        job.intake.read("raw_payment_batches"), expected.db.table("raw_payment_batches")
    )
    assert_results_equal(
        job.reconciled_lines(), expected.table("reconciled_payment_batch_lines")
    )
    assert_results_equal(
        job.published("summary"), expected.table("daily_reconciliation_run")
    )
    assert set(
        rows(
            spark.read.parquet(job.outcomes.folder.current()),
            "payment_batch_line_id",
            "match_status",
        )
    ) == {
        ("waits", "MATCH"),
        ("ousted", "CHECK"),
        ("new rival", "MATCH"),
        ("unreferenced", "MISSING_REFERENCE"),
    }
    assert run_job(Rules()).outcomes.read().where("match_status = 'MATCH'").isEmpty()

    job.outcomes.upsert(
        job.outcomes.read().withColumn("workflow_queue", F.lit("READY"))
    )
    with pytest.raises(MissingEvidenceError):
        run_job()


def test_replaced_export_with_same_row_count_is_ingested(spark, tmp_path):
    store = IngestionStore(spark, str(tmp_path / "loads"))
    for delivery_index, line_id in enumerate("abb"):
        data_dir = Tables([line(line_id, make_invoice_ref(1))]).write(
            tmp_path / str(delivery_index)
        )
        store.take_in(Exports.from_folder(spark, data_dir), day(0))
    assert rows(store.read("raw_payment_batches"), "payment_batch_line_id") == {
        ("a",): 1,
        ("b",): 1,
    }
    assert len(store.folder.versions()) == 2


@pytest.mark.parametrize(
    ("max_steps", "expected"), [(4, 4), (2, 5)], ids=["followed to its end", "given up"]
)
def test_scope_expands_transitively_through_shared_keys(spark, max_steps, expected):
    chain = spark.createDataFrame(
        [([1],), ([1, 2],), ([3, 2],), ([4, 3],), ([8, 9],)], "handles array<long>"
    )
    scope = Scope.around(chain.where(F.size("handles") == 1), chain, max_steps)
    assert scope.restrict(chain).count() == expected
