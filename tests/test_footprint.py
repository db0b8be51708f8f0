"""Test that jobs minimise shuffles of wide rows and leave only published output on disk."""

import pytest

from tallymark.catalogue import discover_queries
from tests.support import footprint
from tests.support.tables import Tables, make_invoice_ref, line, receipt

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    lines = [
        line("paid", make_invoice_ref(1)),
        line("paid", make_invoice_ref(1)),
        line("open", make_invoice_ref(2), 20),
    ]
    receipts = [
        receipt("prompt", make_invoice_ref(1)),
        receipt("late", make_invoice_ref(2), 20, on=30),
    ]
    return Tables(lines, receipts).write(tmp_path_factory.mktemp("footprint"))


@pytest.mark.usefixtures("shared_matching")
def test_deduplication_does_not_shuffle_source_text_of_unique_rows(spark, folder):
    audit_trail = QUERIES["audit_evidence_trail"](spark, folder)
    assert [row.provider_reference for row in audit_trail.collect()] == [
        make_invoice_ref(1)
    ]
    assert not footprint.was_shuffled_by(audit_trail, "provider_reference")


@pytest.mark.usefixtures("shared_matching")
def test_reconciled_lines_shuffle_wide_columns_once(spark, folder):
    lines = QUERIES["reconciled_payment_batch_lines"](spark, folder)
    assert [
        footprint.count_exchanges(lines, name)
        for name in ("receipt_ref", "workflow_queue")
    ] == [0, 0]


@pytest.mark.usefixtures("shared_matching")
def test_receipt_line_with_single_link_is_not_shuffled(spark, folder):
    targets = QUERIES["receipt_payment_batch_targets"](spark, folder)
    assert [
        (row.receipt_line_id, row.linked_statuses) for row in targets.collect()
    ] == [("prompt", "MATCH")]
    assert not footprint.was_shuffled_by(targets, "receipt_ref")


@pytest.mark.usefixtures("shared_matching")
def test_reconciled_receipts_shuffle_wide_columns_once(spark, folder):
    receipts = QUERIES["reconciled_receipt_lines"](spark, folder)
    assert [
        footprint.count_exchanges(receipts, name)
        for name in ("your_reference", "invoice_ref")
    ] == [0, 0]
