"""Test reports against hand-calculated results for a small ledger that covers every match outcome."""

import pytest

from tallymark.catalogue import discover_queries
from tests.support.tables import (
    ONLINE,
    Tables,
    entry,
    make_invoice_ref,
    line,
    make_timestamp,
    money,
    receipt,
    res,
    make_token,
)

LEDGER = Tables(
    lines=[
        line("paid", make_invoice_ref(1), 100),
        line("paid", make_invoice_ref(1), 100),
        line("declined", res(2), 200),
        line("short", make_invoice_ref(3), 300),
        line("waiting", make_invoice_ref(4), 400, on=-1),
        line("blank", " no reference ", 50),
        line("refund", res(5), -145, channel=ONLINE, batch="B2"),
        line("fee", res(5), 45, channel=ONLINE, batch="B2"),
        line("stray", make_invoice_ref(6), 60, batch="B2"),
        line("empty", None, None, None, None, None, None),
    ],
    receipts=[
        receipt("r-paid", make_invoice_ref(1), 100),
        receipt("r-declined", res(2), 200, status="Rejected"),
        receipt("r-short", make_invoice_ref(3), 290, ref="S2"),
        receipt("r-stray", make_invoice_ref(6), 60, ref="S2"),
        receipt("r-net", make_token(5), -100, channel=ONLINE, ref="S3"),
        receipt("r-net-again", make_token(5), -100, on=9, channel=ONLINE, ref="S3"),
        receipt("r-extra", "", 7, ref="S3", status="REJECTED"),
        receipt(
            "r-disputed",
            "CHB",
            -9,
            on=None,
            ref=None,
            transaction_type="chargeback",
            net_amount=money(-10),
        ),
    ],
    mapping=[entry(make_token(5), 5, exported=2), entry(make_token(5), 5, exported=1)],
    notes=[
        {
            "note_id": note_id,
            "payment_batch_line_id": "short",
            "noted_at": make_timestamp(0),
        }
        for note_id in (1, 2)
    ],
)


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    return LEDGER.write(tmp_path_factory.mktemp("ledger"))


def test_source_evidence_preserves_duplicates_and_whitespace(spark, ledger):
    lines = discover_queries()["payment_batch_source_evidence"](spark, ledger).collect()
    receipts = discover_queries()["receipt_source_evidence"](spark, ledger).collect()
    assert [row.item_description for row in lines] == [
        row["item_description"] for row in LEDGER.lines
    ]
    assert {row.channel_type for row in receipts} == {
        "Card Present",
        "E-commerce",
    } and len(receipts) == 8
