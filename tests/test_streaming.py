"""Tests that streaming results match batch results regardless of input file splits or restarts."""

from dataclasses import replace

import pytest

from tallymark.streaming import queries
from tallymark.streaming.receipt_exceptions import ReceiptExceptionStream
from tests.support.comparison import SampleDataset, assert_results_equal, rows
from tests.support.faults import stopped_before_commit_of
from tests.support.tables import (
    ONLINE,
    Tables,
    entry,
    make_invoice_ref,
    line,
    receipt,
    res,
    make_token,
)
from tests.support.tangled import generate_random_tables

# The table that each stream commits last in a micro-batch.
STREAM_OUTPUTS = {
    "stream_receipt_exceptions": "totals",
    "stream_gateway_resolution": "resolutions",
    "stream_exact_matches": "matches",
    "stream_reservation_balances": "balances",
}


@pytest.mark.parametrize("name", STREAM_OUTPUTS)
def test_stream_matches_batch_on_full_input(spark, realistic, name):
    assert_results_equal(
        getattr(queries, name)(spark, realistic.path), realistic.table(name)
    )


@pytest.mark.parametrize("name", STREAM_OUTPUTS)
def test_incremental_stream_recovers_from_failure_before_commit(spark, tmp_path, name):
    tables = generate_random_tables(seed=3)
    increments = [
        Tables(tables.lines[part::3], tables.receipts[part::3], tables.mapping[part::3])
        for part in range(3)
    ]
    if name != "stream_gateway_resolution":
        increments[0] = replace(increments[0], mapping=tables.mapping)
    folder = increments[0].write(tmp_path / "data")

    def run_stream():
        return getattr(queries, name)(spark, folder, str(tmp_path / "stream"))

    run_stream()
    increments[1].deliver(folder)
    with stopped_before_commit_of(STREAM_OUTPUTS[name]):
        run_stream()
    increments[2].deliver(folder)
    assert_results_equal(run_stream(), SampleDataset(folder).table(name))


def test_review_queue_deduplicates_redelivered_lines(spark, tmp_path):
    tables = Tables(
        receipts=[receipt("rejected", "", status="Rejected"), receipt("fine", "")]
    )
    stream = ReceiptExceptionStream(
        spark, tables.write(tmp_path / "data"), str(tmp_path / "stream")
    )
    query = stream.start("100 milliseconds")
    try:
        query.processAllAvailable()
        tables.deliver(tmp_path / "data")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(stream.review_queue.read(), "receipt_line_id") == {("rejected",): 1}


def test_line_is_reported_as_unresolved_until_mapping_arrives(spark, tmp_path):
    folder = Tables(receipts=[receipt("R", make_token(1), channel=ONLINE)]).write(
        tmp_path / "data"
    )

    def run_gateway_resolution():
        resolutions_df = queries.stream_gateway_resolution(
            spark, folder, str(tmp_path / "stream")
        )
        return rows(resolutions_df, "reservation_ref", "wait_days")

    assert run_gateway_resolution() == {(None, None): 1}
    Tables(mapping=[entry(make_token(1), 1, exported=400)]).deliver(folder)
    assert run_gateway_resolution() == {("0000000001", 400): 1}


def test_late_arriving_line_replaces_lower_priority_match(spark, tmp_path):
    folder = Tables(
        [line("early", res(1))], [receipt("R", f"{res(1)} {make_invoice_ref(1)}")]
    ).write(tmp_path / "data")

    def run_exact_matching():
        matches_df = queries.stream_exact_matches(
            spark, folder, str(tmp_path / "stream")
        )
        return rows(matches_df, "payment_batch_line_id", "match_rule")

    assert run_exact_matching() == {("early", "RESERVATION"): 1}
    Tables([line("late", make_invoice_ref(1))]).deliver(folder)
    assert run_exact_matching() == {("late", "INVOICE"): 1}
