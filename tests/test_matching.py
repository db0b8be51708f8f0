"""Test each business rule of the matching cascade on synthetic lines with hand-written expected results."""

from dataclasses import dataclass, field
from decimal import Decimal

import pytest

from tallymark.plans.reconciliation import Reconciliation
from tallymark.sources.rules import Rules
from tests.support.comparison import SampleDataset, assert_results_equal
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


@dataclass
class MatchingCase:
    """A matching test case. ``expected`` holds (line ID, match status, match rule, receipt line ID) tuples."""

    lines: list[dict]
    receipts: list[dict]
    expected: list[tuple]
    mapping: list[dict] = field(default_factory=list)


MATCHING_CASES = {
    "an invoice beats a reservation": MatchingCase(
        [line("a", f"{res(1)} {make_invoice_ref(1)}")],
        [receipt("a1", res(1)), receipt("a2", make_invoice_ref(1))],
        [("a", "MATCH", "INVOICE", "a2")],
    ),
    "equal payments give one match, of the smallest ids": MatchingCase(
        [line("b1", make_invoice_ref(2)), line("b2", make_invoice_ref(2))],
        [receipt("b1", make_invoice_ref(2)), receipt("b2", make_invoice_ref(2))],
        [("b1", "MATCH", "INVOICE", "b1"), ("b2", "CHECK", None, None)],
    ),
    "a rejected attempt can win over its retry": MatchingCase(
        [line("c", res(3))],
        [receipt("c1", res(3), status="Rejected"), receipt("c2", res(3))],
        [("c", "REJECTED", "RESERVATION", "c1")],
    ),
    "the window is that of the line's channel": MatchingCase(
        [
            line("d1", make_invoice_ref(4), channel=ONLINE),
            line("d2", make_invoice_ref(5), channel=ONLINE),
            line("d3", make_invoice_ref(6)),
        ],
        [
            receipt("d1", make_invoice_ref(4), on=-3),
            receipt("d2", make_invoice_ref(5), on=4),
            receipt("d3", make_invoice_ref(6), on=1, channel=ONLINE),
        ],
        [
            ("d1", "MATCH", "INVOICE", "d1"),
            ("d2", "CHECK", None, None),
            ("d3", "CHECK", None, None),
        ],
    ),
    "a line outside the window is no rival": MatchingCase(
        [line("m1", make_invoice_ref(15), on=-9), line("m2", make_invoice_ref(15))],
        [receipt("m", make_invoice_ref(15))],
        [("m1", "CHECK", None, None), ("m2", "MATCH", "INVOICE", "m")],
    ),
    "a channel without a rule never matches": MatchingCase(
        [line("e", make_invoice_ref(7), channel="PHONE_ORDER")],
        [receipt("e", make_invoice_ref(7))],
        [("e", "CHECK", None, None)],
    ),
    "an acquirer reference is compared as the provider wrote it": MatchingCase(
        [line("f1", "RA 800001"), line("f2", "RA 800002")],
        [
            receipt("f1", "", acquirer_reference="800001"),
            receipt("f2", "", acquirer_reference="RA800002"),
        ],
        [("f1", "MATCH", "ACQUIRER_REFERENCE", "f1"), ("f2", "CHECK", None, None)],
    ),
    "a token resolves only for an online line": MatchingCase(
        [line("g1", res(8)), line("g2", res(8), channel=ONLINE)],
        [receipt("g", make_token(8), channel=ONLINE)],
        [("g1", "CHECK", None, None), ("g2", "MATCH", "GATEWAY_TOKEN_RESOLUTION", "g")],
        [entry(make_token(8), 8)],
    ),
    "a refund pairs with each of its fee lines, whatever the dates": MatchingCase(
        [
            line("h", res(9), -200),
            line("h1", res(9), 45),
            line("h2", res(9), 45),
            line("h3", res(9), 45, batch="B2"),
        ],
        [receipt("h", make_token(9), -155, on=20, channel=ONLINE)],
        [
            (line_id, "CANCELLATION_FEE", "CANCELLATION_FEE", "h")
            for line_id in ("h", "h", "h1", "h2")
        ]
        + [("h3", "CHECK", None, None)],
        [entry(make_token(9), 9)],
    ),
    "a variance takes the closest amount of the same sign": MatchingCase(
        [line("i", make_invoice_ref(10), 10)],
        [
            receipt("i1", make_invoice_ref(10), -1),
            receipt("i2", make_invoice_ref(10), 11, status="Rejected"),
            receipt("i3", make_invoice_ref(10), 70),
        ],
        [("i", "AMOUNT_VARIANCE", "AMOUNT_VARIANCE", "i3")],
    ),
    "a matched receipt can still serve a variance, but not for a fee line": MatchingCase(
        [line("j1", res(11), 40), line("j2", res(11), 45), line("j3", res(11), 90)],
        [receipt("j", res(11), 40)],
        [
            ("j1", "MATCH", "RESERVATION", "j"),
            ("j2", "CHECK", None, None),
            ("j3", "AMOUNT_VARIANCE", "AMOUNT_VARIANCE", "j"),
        ],
    ),
    "an online line has no variance by invoice": MatchingCase(
        [line("k", make_invoice_ref(12), channel=ONLINE)],
        [receipt("k", make_invoice_ref(12), 99)],
        [("k", "CHECK", None, None)],
    ),
    "nulls match nothing": MatchingCase(
        [
            line("l1", make_invoice_ref(13), market=None),
            line("l2", make_invoice_ref(14), None),
            line("l3", None),
        ],
        [
            receipt("l1", make_invoice_ref(13), market=None),
            receipt("l2", make_invoice_ref(14), None),
            receipt("l3", None),
        ],
        [
            ("l1", "CHECK", None, None),
            ("l2", "CHECK", None, None),
            ("l3", "MISSING_REFERENCE", None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Reconcile all cases in a single run, which is safe because they share no references."""
    tables = Tables()
    for case in MATCHING_CASES.values():
        tables.lines += case.lines
        tables.receipts += case.receipts
        tables.mapping += case.mapping
    run = Reconciliation.from_folder(
        spark, tables.write(tmp_path_factory.mktemp("cases"))
    )
    return run.outcomes.select(
        "payment_batch_line_id", "match_status", "match_rule", "receipt_line_id"
    ).collect()


@pytest.mark.parametrize("rule", MATCHING_CASES)
def test_matching_rule_produces_expected_outcomes(outcomes, rule):
    line_ids = {row["payment_batch_line_id"] for row in MATCHING_CASES[rule].lines}
    assert (
        sorted(tuple(row) for row in outcomes if row[0] in line_ids)
        == MATCHING_CASES[rule].expected
    )


@pytest.mark.parametrize(
    "rules",
    [
        Rules(),
        Rules(
            {"GB": Decimal(0), "FR": Decimal(-55)},
            {ONLINE: 2**31 - 1, "CARD_PRESENT": -1, "PHONE_ORDER": 1},
        ),
    ],
    ids=["no rules", "extreme rules"],
)
def test_reconciliation_handles_empty_and_extreme_rules(spark, tmp_path, rules):
    tables = generate_random_tables(seed=2, size=150)
    tables.rules = rules
    sample = SampleDataset(tables.write(tmp_path))
    run = Reconciliation.from_folder(spark, sample.path)
    assert run.rules == rules
    assert_results_equal(
        run.reconciled_lines, sample.table("reconciled_payment_batch_lines")
    )
