"""Test reference parsing and exception classification with hand-written inputs and expected results."""

import pytest

from tallymark.parsing import batch_lines, keys, receipt_lines
from tests.support.comparison import rows
from tests.support.tables import (
    ONLINE,
    to_arrow_table,
    entry,
    make_invoice_ref,
    line,
    receipt,
    res,
    make_token,
)


@pytest.fixture
def parse_lines(spark):
    return lambda lines: batch_lines.parse(
        spark.createDataFrame(to_arrow_table("raw_payment_batches", lines))
    )


@pytest.fixture
def parse_receipts(spark):
    def parse(receipts, mapping=()):
        mapping_df = spark.createDataFrame(
            to_arrow_table("raw_gateway_reference_mapping", list(mapping))
        )
        return receipt_lines.parse(
            spark.createDataFrame(to_arrow_table("raw_receipts", receipts)), mapping_df
        )

    return parse


def test_extracts_references_from_description(parse_lines):
    cases = {
        "RES: 0012345678 INV000000000007": (
            "0012345678",
            "000000000007",
            None,
            "PARSED",
        ),
        "RES 123456789012": ("1234567890", None, None, "PARSED"),
        "RES 123 RES 0000000001 RES 0000000002": ("0000000001", None, None, "PARSED"),
        "EXTRA 1234567": (None, None, "1234567", "PARSED"),
        "x" * 12_000 + "\nRES0000000009": ("0000000009", None, None, "PARSED"),
        "res 0012345678 RA 12345 RES ١٢٣٤٥٦٧٨٩٠": (None, None, None, "UNRESOLVED"),
        None: (None, None, None, "UNRESOLVED"),
    }
    parsed_df = parse_lines([line(str(i), text) for i, text in enumerate(cases)])
    columns = (
        "item_description",
        "reservation_ref",
        "invoice_ref",
        "acquirer_reference",
        "reference_parse_status",
    )
    assert {row[0]: row[1:] for row in rows(parsed_df, *columns)} == cases


def test_trims_spaces_but_not_tabs_and_removes_duplicates(parse_lines):
    padded_line = line("L1", "   ", market=" gb ", channel="e_commerce\t")
    assert rows(
        parse_lines([padded_line, padded_line]),
        "market_code",
        "channel_type",
        "item_description",
    ) == {("GB", "E_COMMERCE\t", ""): 1}


def test_extracts_gateway_token_only_at_start_of_text(parse_receipts):
    texts = ["ABCDEFGH/app", " ABCDEFGH", "ABCDEFG", "A" * 25, "x\nABCDEFGH"]
    parsed_df = parse_receipts([receipt(str(i), text) for i, text in enumerate(texts)])
    assert [
        row.gateway_token for row in parsed_df.orderBy("receipt_line_id").collect()
    ] == [
        "ABCDEFGH",
        None,
        None,
        "A" * 20,
        None,
    ]


def test_online_receipts_resolve_reservations_only_from_mapping(parse_receipts):
    receipts = [
        receipt("conflict", make_token(1), channel=ONLINE),
        receipt("unmapped", f"{make_token(2)} {res(9)}", channel=ONLINE),
        receipt("in person", f"{make_token(1)} {res(9)}"),
    ]
    mapping = [
        entry(make_token(1), 1),
        entry(make_token(1), 1, " gb"),
        entry(make_token(1), 2),
        entry(make_token(2), 3, "DE"),
    ]
    parsed_df = parse_receipts(receipts, mapping)
    assert rows(
        parsed_df, "receipt_line_id", "reservation_ref", "reference_resolution_method"
    ) == {
        ("conflict", "0000000001", "GATEWAY_MAPPING"): 1,
        ("conflict", "0000000002", "GATEWAY_MAPPING"): 1,
        ("unmapped", None, "DIRECT_RESERVATION"): 1,
        ("in person", "0000000009", "DIRECT_RESERVATION"): 1,
    }


def test_classifies_exception_types_by_precedence(parse_receipts):
    cases = {
        ("first chargeback", "Rejected", "", 10): "CHARGEBACK",
        ("Refund after fee", "Rejected", "", 10): "REFUND_WITH_CANCELLATION_FEE",
        ("Refund", "Rejected", "cancellation fee", -10): "REJECTED_CARD_TRANSACTION",
        (
            "Payment",
            "Accepted",
            "Cancellation\nfee",
            -10,
        ): "REFUND_WITH_CANCELLATION_FEE",
        (None, None, "CANCELLATION_FEE", 10): "CANCELLATION_FEE",
        ("Fee refund", "REJECTED", "CANCELLATIONFEE CHB", -10): "STANDARD_PAYMENT",
    }
    receipts = [
        receipt(str(i), text, amount, status=status, transaction_type=transaction_type)
        for i, (transaction_type, status, text, amount) in enumerate(cases)
    ]
    columns = (
        "transaction_type",
        "transaction_status",
        "your_reference",
        "gross_amount",
        "receipt_exception_type",
    )
    assert {
        row[:-1]: row[-1] for row in rows(parse_receipts(receipts), *columns)
    } == cases


def test_builds_match_keys_and_occurrence_numbers(parse_lines):
    lines = [
        line("undated", make_invoice_ref(1), -0.5, on=None),
        line("b", make_invoice_ref(1), -0.5),
        line("a", make_invoice_ref(1), -0.5, on=1),
    ]
    keyed_df = keys.with_batch_line_keys(
        parse_lines([*lines, line("large", make_invoice_ref(1), "1234567890123456.78")])
    )
    assert set(
        rows(
            keyed_df,
            "payment_batch_line_id",
            "key_invoice",
            "key_reservation",
            "occurrence_invoice",
        )
    ) == {
        ("b", "000000000001|-0.50", None, 1),
        ("a", "000000000001|-0.50", None, 2),
        ("undated", "000000000001|-0.50", None, 3),
        ("large", "000000000001|1234567890123456.78", None, 1),
    }
