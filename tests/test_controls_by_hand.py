"""Test every branch and boundary of the controls and suggestions against manually calculated results.

Dates are day offsets from May 31, and a dash represents null.
"""

import pytest

from tallymark.catalogue import discover_queries
from tallymark.sources.rules import Rules
from tests.support.comparison import assert_table
from tests.support.tables import (
    IN_PERSON,
    ONLINE,
    Tables,
    day,
    entry,
    make_invoice_ref,
    line,
    money,
    receipt,
    res,
    make_token,
)

CHARGEBACK = {"transaction_type": "Chargeback", "amount": -1, "on": 20}
NET_REFUND = {"transaction_type": "Refund less fee", "amount": -55, "channel": ONLINE}


@pytest.fixture
def check(spark, tmp_path):
    return lambda name, tables, expected: assert_table(
        discover_queries()[name](spark, tables.write(tmp_path)), expected
    )


def build_cancellation_lines(booking: int, fees: int = 1) -> list[dict]:
    return [
        line(f"{booking}:{number}", res(booking), amount)
        for number, amount in enumerate([-100, *[45] * fees])
    ]


def test_open_line_diagnosis(check):
    lines = [
        line("no date", make_invoice_ref(1), on=None),
        line("no rule", make_invoice_ref(9), channel="PHONE_ORDER"),
        line("a winner", make_invoice_ref(2)),
        line("loser", make_invoice_ref(2)),
        line("late", f"{make_invoice_ref(3)} {res(3)}"),
        line("other amount", make_invoice_ref(4)),
        line("unmapped", res(5), channel=ONLINE),
        line("mapped", res(6), channel=ONLINE),
        line("no reference", ""),
    ]
    receipts = [
        receipt("1", make_invoice_ref(1)),
        receipt("2", make_invoice_ref(2)),
        receipt("3", f"{make_invoice_ref(3)} {res(3)}", on=1),
    ]
    receipts += [
        receipt("3b", res(3), 5, on=1),
        receipt("4", make_invoice_ref(4), 5, status="Rejected"),
    ]
    expected = """
        payment_batch_line_id | related_receipt_lines | cause
        no date               | 1                     | INCOMPLETE_LINE
        no rule               | 0                     | INCOMPLETE_LINE
        loser                 | 1                     | RECEIPT_CONTESTED
        late                  | 2                     | DATE_OR_CHANNEL
        other amount          | 1                     | AMOUNT_DIFFERENCE
        unmapped              | 0                     | MISSING_MAPPING
        mapped                | 0                     | NO_RECEIPT
    """
    check(
        "open_line_diagnosis",
        Tables(
            lines, receipts, [entry(make_token(5), 5, "FR"), entry(None, 6, " gb ")]
        ),
        expected,
    )


def test_repeated_open_references(check):
    lines = [
        line("a", make_invoice_ref(1), 10, on=-2),
        line("b", make_invoice_ref(1), None, batch="B2"),
        line("c", make_invoice_ref(1), 5, None, batch=None),
    ]
    lines += [
        line("one batch", make_invoice_ref(2)),
        line("no batch", make_invoice_ref(2), batch=None),
    ]
    lines += [
        line(batch, make_invoice_ref(0), None, None, batch=batch, market=None)
        for batch in ("B1", "B2")
    ]
    expected = """
        market_code | primary_reference | batch_count | line_count | open_amount | first_date | last_date
        GB          | 000000000001      | 2           | 3          | 15          | -2         | 0
        -           | 000000000000      | 2           | 2          | 0           | -          | -
    """
    check("repeated_open_references", Tables(lines), expected)


def test_rejected_without_later_payment(check):
    follow_up_cases = {
        "paid a second later": {"transaction_time": "12:00:01"},
        "paid next day at no time": {"on": 1, "transaction_time": None, "amount": 1},
        "paid at the same time": {},
        "refunded": {"on": 1, "amount": -100},
        "charged back": {"on": 1, "transaction_type": "Chargeback"},
        "pending": {"on": 1, "status": "Pending"},
        "paid abroad": {"on": 1, "market": "FR"},
        "paid on no date": {"on": None},
    }
    receipts = [receipt("no reference", "", status="Rejected")]
    for number, (name, columns) in enumerate(follow_up_cases.items()):
        receipts += [
            receipt(name, make_invoice_ref(number), status="Rejected"),
            receipt(str(number), make_invoice_ref(number), **columns),
        ]
    expected = """
        receipt_line_id       | has_reference
        no reference          | False
        paid at the same time | True
        refunded              | True
        charged back          | True
        pending               | True
        paid abroad           | True
        paid on no date       | True
    """
    check("rejected_without_later_payment", Tables(receipts=receipts), expected)


def test_chargebacks_on_allocated_payments(check):
    lines = [
        line("paid", make_invoice_ref(1)),
        line("open", make_invoice_ref(1), 30, on=5),
        line("refund", make_invoice_ref(3), -9),
        line("booked", res(2)),
    ]
    references = {
        "allocated": f"{res(2)} {make_invoice_ref(1)}",
        "unallocated": "CHB 0000000002",
        "of a refund": make_invoice_ref(3),
        "blank": "",
    }
    receipts = [
        receipt("R", make_invoice_ref(1)),
        *(receipt(name, text, **CHARGEBACK) for name, text in references.items()),
    ]
    expected = """
        receipt_line_id | original_reference | original_line_count | allocated_amount | finding
        allocated       | 000000000001       | 2                   | 100              | ALLOCATED
        unallocated     | 0000000002         | 1                   | 0                | NOT_ALLOCATED
        of a refund     | 000000000003       | 0                   | 0                | NOT_FOUND
        blank           | -                  | 0                   | 0                | NO_REFERENCE
    """
    check("chargebacks_on_allocated_payments", Tables(lines, receipts), expected)


def test_amount_variance_review(check):
    cases = {
        "charge": (100, 145, 100, "GB"),
        "fee": (100, 55, None, "GB"),
        "fee without a rule": (100, 55, None, "FR"),
        "five cents": (100, 99.95, None, "GB"),
        "six cents": (-100, -100.06, None, "GB"),
    }
    tables = Tables()
    for number, (name, (line_amount, gross_amount, net_amount, market)) in enumerate(
        cases.items()
    ):
        tables.lines.append(
            line(name, make_invoice_ref(number), line_amount, market=market)
        )
        tables.receipts.append(
            receipt(
                name,
                make_invoice_ref(number),
                gross_amount,
                market=market,
                net_amount=money(net_amount),
            )
        )
    expected = """
        payment_batch_line_id | variance_amount | direction | explanation      | escalate
        charge                | 45              | OVER      | PROVIDER_CHARGE  | False
        fee                   | -45             | UNDER     | CANCELLATION_FEE | False
        fee without a rule    | -45             | UNDER     | UNEXPLAINED      | True
        five cents            | -0.05           | UNDER     | ROUNDING         | False
        six cents             | -0.06           | OVER      | UNEXPLAINED      | True
    """
    check("amount_variance_review", tables, expected)


def test_refund_fee_review(check):
    receipts = [
        receipt(str(number), make_token(number), **NET_REFUND) for number in range(1, 5)
    ]
    receipts.append(receipt("5", make_token(5), market="FR", **NET_REFUND))
    mapping = [
        entry(make_token(1), 1),
        entry(make_token(1), 9),
        entry(make_token(2), 2),
        entry(make_token(3), 3),
    ]
    expected = """
        receipt_line_id | retained_fee | implied_refund | pair_count | finding
        1               | 45           | -100           | 1          | CONFIRMED
        2               | 45           | -100           | 2          | AMBIGUOUS
        3               | 45           | -100           | 0          | NOT_CONFIRMED
        4               | 45           | -100           | 0          | NO_RESERVATION
        5               | -            | -              | 0          | NO_FEE_RULE
    """
    check(
        "refund_fee_review",
        Tables(
            build_cancellation_lines(1)
            + build_cancellation_lines(2, 2)
            + build_cancellation_lines(3, 0),
            receipts,
            mapping,
        ),
        expected,
    )


def test_reused_receipt_control(check):
    lines = [
        *build_cancellation_lines(1),
        *build_cancellation_lines(2, fees=2),
        line("exact", make_invoice_ref(3)),
        line("near", make_invoice_ref(3), 90),
    ]
    receipts = [
        receipt("one pair", make_token(1), **NET_REFUND),
        receipt("two pairs", make_token(2), **NET_REFUND),
    ]
    tables = Tables(
        lines,
        [*receipts, receipt("two stages", make_invoice_ref(3))],
        [entry(make_token(1), 1), entry(make_token(2), 2)],
    )
    expected = """
    receipt_line_id | exact_uses | fee_pair_uses | variance_uses | linked_line_count | claimed_amount | excess_amount
    two pairs       | 0          | 2             | 0             | 3                 | -10            | 45
    two stages      | 1          | 0             | 1             | 2                 | 190            | 90
    """
    check("reused_receipt_control", tables, expected)


def test_source_file_control(check):
    lines = [
        line(f"{day_offset}:{n}", "", exported=day_offset)
        for day_offset, count in enumerate([28, 1, 1])
        for n in range(count)
    ]
    fully_duplicated = [receipt("a", "", channel=" card_present ")] * 2
    partially_duplicated = [receipt(name, "", exported=1) for name in "bbc"]
    receipts = [
        *fully_duplicated,
        *partially_duplicated,
        receipt("unlisted", "", channel=ONLINE, exported=3),
    ]
    expected = """
        source              | export_date | row_count | line_count | prior_week_lines | control_status
        raw_payment_batches | 0           | 28        | 28         | 0                | OK
        raw_payment_batches | 1           | 1         | 1          | 28               | OK
        raw_payment_batches | 2           | 1         | 1          | 29               | SMALL
        raw_payment_batches | 3           | 0         | 0          | 30               | MISSING
        raw_receipts        | 0           | 2         | 1          | 0                | DUPLICATED
        raw_receipts        | 1           | 3         | 2          | 1                | OK
        raw_receipts        | 2           | 0         | 0          | 3                | MISSING
        raw_receipts        | 3           | 0         | 0          | 3                | MISSING
    """
    check(
        "source_file_control",
        Tables(lines, receipts, rules=Rules(date_windows={IN_PERSON: 0})),
        expected,
    )


def test_gateway_mapping_audit(check):
    entries = [
        (1, 1, -3, 100),
        (2, 2, 0, 100),
        (2, 9, 8, 1),
        (3, 3, 4, 100),
        (4, 4, None, 100),
        (5, 5, 3, None),
    ]
    mapping = [
        entry(
            make_token(n),
            reservation,
            transaction_date=day(day_offset),
            amount=money(amount),
        )
        for n, reservation, day_offset, amount in entries
    ]
    receipts = [
        receipt(str(number), make_token(number), channel=ONLINE)
        for number in range(1, 7)
    ]
    expected = """
        receipt_line_id | reference_count | nearest_day_gap | amount_agrees | finding
        2               | 2               | 0               | True          | CONFLICT
        3               | 1               | 4               | True          | STALE
        4               | 1               | -               | True          | STALE
        5               | 1               | 3               | False         | AMOUNT_DIFFERS
    """
    check("gateway_mapping_audit", Tables(receipts=receipts, mapping=mapping), expected)


def test_missing_gateway_mappings(check):
    receipts = [
        receipt("a", make_token(1), 10, -1, ONLINE, status="Rejected"),
        receipt("b", make_token(1), 20, 2, ONLINE),
        receipt("c", make_token(1), None, None, ONLINE, market=None),
        receipt("mapped", make_token(1), channel=ONLINE, market="FR"),
        receipt("in person", make_token(2)),
        receipt("disputed", make_token(3), channel=ONLINE, **CHARGEBACK),
    ]
    expected = """
        market_code | gateway_token | receipt_line_count | gross_amount | first_date | last_date | escalate
        GB          | TOKEN0001     | 2                  | 30           | -1         | 2         | True
        -           | TOKEN0001     | 1                  | 0            | -          | -         | False
    """
    check(
        "missing_gateway_mappings",
        Tables(receipts=receipts * 2, mapping=[entry(make_token(1), 1, "FR")]),
        expected,
    )


def test_historical_reanalysis(check):
    lines = [
        line("cleared", make_invoice_ref(1)),
        line("ousted", make_invoice_ref(2)),
        line("moved", make_invoice_ref(3)),
        line("same", make_invoice_ref(4)),
    ]
    receipts = [
        receipt("1", make_invoice_ref(1), exported=1),
        receipt("2", make_invoice_ref(2)),
        receipt("3b", make_invoice_ref(3)),
    ]
    tables = Tables(
        [*lines, line("late rival", make_invoice_ref(2), exported=1)],
        [*receipts, receipt("3a", make_invoice_ref(3), exported=1)],
    )
    expected = """
        payment_batch_line_id | status_before | status_after | receipt_line_before | receipt_line_after
        cleared               | CHECK         | MATCH        | -                   | 1
        ousted                | MATCH         | CHECK        | 2                   | -
        moved                 | MATCH         | MATCH        | 3b                  | 3a
    """
    check("historical_reanalysis", tables, expected)


def test_mapping_update_impact(check):
    approval = {
        "market_code": "GB",
        "reason": "typo",
        "reviewer": "analyst",
        "approval_date": day(1),
    }
    updates = [
        {
            "update_id": 1,
            "gateway_token": make_token(1),
            "merchant_reference": "0000000002",
            **approval,
        },
        {
            "update_id": 2,
            "gateway_token": make_token(3),
            "merchant_reference": "0000000003",
            **approval,
            "reviewer": None,
        },
    ]
    lines = [line(str(number), res(number), channel=ONLINE) for number in (1, 2, 3)]
    receipts = [
        receipt(str(number), make_token(number), channel=ONLINE) for number in (1, 3)
    ]
    expected = """
        payment_batch_line_id | status_before | status_after | became_ready
        1                     | MATCH         | CHECK        | False
        2                     | CHECK         | MATCH        | True
    """
    check(
        "mapping_update_impact",
        Tables(lines, receipts, [entry(make_token(1), 1)], updates=updates),
        expected,
    )


def test_rule_change_impact(check):
    lines = [
        line("one day", make_invoice_ref(1)),
        line("two days", make_invoice_ref(2), 20),
        line("unpaid", make_invoice_ref(3), None),
    ]
    lines += [
        line("refund", res(4), -100, market="FR"),
        line("fee", res(4), 40, market="FR"),
    ]
    receipts = [
        receipt("1", make_invoice_ref(1), on=1),
        receipt("2", make_invoice_ref(2), 20, on=2),
    ]
    receipts.append(receipt("4", make_token(4), -60, 9, ONLINE, market="FR"))
    expected = """
        market_code | status_before | status_after     | line_count | line_amount | example_line_id
        GB          | CHECK         | MATCH            | 1          | 100         | one day
        GB          | CHECK         | CHECK            | 2          | 20          | two days
        FR          | CHECK         | CANCELLATION_FEE | 2          | -60         | fee
    """
    check(
        "rule_change_impact",
        Tables(lines, receipts, [entry(make_token(4), 4, "FR")]),
        expected,
    )


def test_occurrence_paired_matches(check):
    lines = [
        line("a", make_invoice_ref(1)),
        line("b", make_invoice_ref(1)),
        line("lost", make_invoice_ref(2), on=-9),
        line("not renumbered", make_invoice_ref(2)),
    ]
    receipts = [
        receipt("later", make_invoice_ref(1), transaction_time="13:00:00"),
        receipt("sooner", make_invoice_ref(1)),
        receipt("R", make_invoice_ref(2)),
    ]
    expected = """
        payment_batch_line_id | receipt_line_id | match_rule | occurrence
        a                     | sooner          | INVOICE    | 1
        b                     | later           | INVOICE    | 2
    """
    check("occurrence_paired_matches", Tables(lines, receipts), expected)


def test_split_payment_matches(check):
    bookings = [
        ([90], [30, 60]),
        ([30, 60, None], [90]),
        ([10, 80], [30, 60]),
        ([90], [90]),
        ([90], [30, 60, 1]),
    ]
    tables = Tables()
    for booking, (line_amounts, receipt_amounts) in enumerate(bookings):
        tables.lines += [
            line(f"{booking}:{n}", res(booking), amount)
            for n, amount in enumerate(line_amounts)
        ]
        tables.receipts += [
            receipt(f"{booking}:{n}", res(booking), amount, on=9)
            for n, amount in enumerate(receipt_amounts)
        ]
    expected = """
        reservation_ref | line_count | receipt_line_count | total_amount | shape
        0000000000      | 1          | 2                  | 90           | SPLIT
        0000000001      | 2          | 1                  | 90           | GROUPED
        0000000002      | 2          | 2                  | 90           | MANY_TO_MANY
    """
    check("split_payment_matches", tables, expected)


def test_near_reference_suggestions(check):
    mistyped_numbers = {
        "changed": 1235,
        "swapped": 1324,
        "two changes": 1299,
        "far swap": 4231,
    }
    receipts = [
        receipt(name, make_invoice_ref(number))
        for name, number in mistyped_numbers.items()
    ]
    receipts += [
        receipt("late", make_invoice_ref(1235), on=1),
        receipt("pending", make_invoice_ref(1235), status="Pending"),
    ]
    expected = """
        receipt_line_id | reference_kind | suggested_reference | line_reference
        changed         | INVOICE        | 000000001235        | 000000001234
        swapped         | INVOICE        | 000000001324        | 000000001234
        first digit     | RESERVATION    | 9000000007          | 0000000007
    """
    tables = Tables(
        [line("L", f"{make_invoice_ref(1234)} {res(7)}")],
        [*receipts, receipt("first digit", res(9_000_000_007))],
    )
    check("near_reference_suggestions", tables, expected)


def test_unreferenced_line_suggestions(check):
    receipts = [
        receipt(name, "", on=day_offset, channel=ONLINE)
        for name, day_offset in {"a": 3, "c": 1, "b": -1, "late": 4}.items()
    ]
    receipts += [
        receipt("in person", ""),
        receipt("disputed", "", channel=ONLINE, transaction_type="Chargeback"),
    ]
    expected = """
        payment_batch_line_id | candidate_count | suggested_receipt_line_id | day_gap
        online                | 3               | b                         | 1
        no amount             | 0               | -                         | -
    """
    lines = [line("online", "", channel=ONLINE), line("no amount", "", None)]
    check("unreferenced_line_suggestions", Tables(lines, receipts), expected)
