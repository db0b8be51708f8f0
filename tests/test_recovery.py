"""Test recovery jobs that have no SQL equivalent against brute-force results and hand-written cases."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest

from tallymark.operators.limits import MAX_ROWS_PER_GROUP
from tallymark.parsing.references import REFERENCE_COLUMNS
from tallymark.recovery import queries
from tallymark.recovery.contest import QueueEntry, run_matching_rounds
from tests.support import brute_force
from tests.support.comparison import SampleDataset, project_records, rows
from tests.support.tables import (
    ONLINE,
    Tables,
    make_invoice_ref,
    line,
    receipt,
    res,
    make_transfer,
)

pytestmark = pytest.mark.usefixtures("shared_matching")

CANDIDATE_COLUMNS = (
    "payment_batch_line_id",
    "receipt_line_id",
    "match_priority",
    "payment_batch_date",
    "receipt_date",
)


def assert_exhaustive_matching_equals_brute_force(spark, sample):
    actual = queries.exact_matches_to_exhaustion(spark, sample.path)
    expected = brute_force.match_mutual_best_iteratively(
        sample.records("exact_match_candidates")
    )
    assert max(match["match_round"] for match in expected) > 1
    assert rows(actual) == project_records(expected, actual.columns)


@pytest.mark.parametrize("seed", range(5))
def test_matching_rounds_equal_brute_force_on_random_inputs(seed):
    rng = Random(seed)
    for _ in range(200):
        entries = []
        for i, is_line in product(range(rng.randrange(1, 25)), (True, False)):
            day, window = rng.randrange(4), rng.choice([0, 2]) if is_line else 0
            # A line has one key per rule, while a receipt line with conflicting mappings has several.
            priorities = (
                rng.sample([1, 2, 3], 2) if is_line else rng.choices([1, 2, 3], k=3)
            )
            keys = {
                (f"{priority}-{rng.randrange(3)}", priority) for priority in priorities
            }
            entries += [
                QueueEntry(str(i), is_line, *key, day, window, True, False)
                for key in keys
            ]
        candidates = [
            dict(
                zip(
                    CANDIDATE_COLUMNS,
                    (left.id, right.id, left.match_priority, left.day, right.day),
                )
            )
            for left, right in product(entries, repeat=2)
            if left.is_line
            and not right.is_line
            and left.key == right.key
            and abs(left.day - right.day) <= left.window
        ]
        expected = project_records(
            brute_force.match_mutual_best_iteratively(candidates),
            [*CANDIDATE_COLUMNS[:3], "match_round"],
        )
        assert Counter(run_matching_rounds(entries)) == expected


def test_exhaustive_matching_equals_brute_force(spark, sample):
    assert_exhaustive_matching_equals_brute_force(spark, sample)


def test_exhaustive_matching_when_queue_count_exceeds_task_limit(
    spark, tangled, configure
):
    configure({MAX_ROWS_PER_GROUP.setting: 100})
    assert_exhaustive_matching_equals_brute_force(spark, tangled)


def test_exhaustive_matching_when_queue_length_exceeds_task_limit(
    spark, tmp_path, configure
):
    lines = [
        line(
            f"{n * 37 % 101:03d}",
            f"{make_invoice_ref(1)} RA {n % 2:06d}",
            on=n % 3,
            channel=ONLINE,
        )
        for n in range(90)
    ]
    receipts = [
        receipt(
            f"{n * 53 % 101:03d}",
            make_invoice_ref(1) if n % 3 else "RA 000000",
            on=n % 2 * 2,
        )
        for n in range(90)
    ]
    configure({MAX_ROWS_PER_GROUP.setting: 160})
    assert_exhaustive_matching_equals_brute_force(
        spark, SampleDataset(Tables(lines, receipts).write(tmp_path))
    )


def test_many_identical_payments_are_matched_in_id_order(spark, tmp_path, configure):
    configure({MAX_ROWS_PER_GROUP.setting: 1000})
    line_ids = [f"{i:04d}" for i in range(5000)]
    text = f"{res(1)} {make_invoice_ref(1)}"
    folder = Tables(
        [line(line_id, text) for line_id in line_ids],
        [receipt(line_id, text) for line_id in line_ids[:-7]],
    ).write(tmp_path)
    actual = queries.exact_matches_to_exhaustion(spark, folder)
    assert rows(
        actual, "payment_batch_line_id", "receipt_line_id", "match_rule", "match_round"
    ) == Counter(
        (line_id, line_id, "INVOICE", match_round)
        for match_round, line_id in enumerate(line_ids[:-7], 1)
    )


def test_settlement_groups_equal_brute_force(spark, sample):
    all_rows = sample.records("reconciled_payment_batch_lines")
    batched_rows = [row for row in all_rows if row["payment_batch_id"] is not None]
    lines_by_batch = defaultdict(dict)
    for row in batched_rows:
        lines_by_batch[row["payment_batch_id"]][row["payment_batch_line_id"]] = row
    edges = [
        (row["payment_batch_id"], (row["receipt_ref"],))
        for row in batched_rows
        if row["receipt_ref"] is not None
    ]

    expected = Counter()
    for component in brute_force.find_components(lines_by_batch, edges):
        batches = component & lines_by_batch.keys()
        group_lines = [
            row for batch in batches for row in lines_by_batch[batch].values()
        ]
        amount = sum(row["line_total"] or 0 for row in group_lines)
        all_matched = all(row["match_status"] == "MATCH" for row in group_lines)
        expected.update(
            (
                batch,
                min(batches),
                len(batches),
                len(component - batches),
                amount,
                all_matched,
            )
            for batch in batches
        )
    assert rows(queries.settlement_groups(spark, sample.path)) == expected


def test_booking_case_files_equal_brute_force(spark, sample):
    records = [
        (("LINE", row["payment_batch_line_id"]), row)
        for row in sample.records("parsed_payment_batch_lines")
    ]
    records += [
        (("RECEIPT", row["receipt_line_id"]), row)
        for row in sample.records("parsed_receipt_lines")
    ]
    nodes = {node for node, _ in records}
    edges = [
        (node, (column, row["market_code"], row[column]))
        for node, row in records
        for column in REFERENCE_COLUMNS
    ]

    expected = Counter()
    for component in brute_force.find_components(
        nodes, [edge for edge in edges if None not in edge[1]]
    ):
        members = component & nodes
        case_id, type_counts = min(map(":".join, members)), Counter(
            record_type for record_type, _ in members
        )
        expected.update(
            (*member, case_id, type_counts["LINE"], type_counts["RECEIPT"])
            for member in members
        )
    assert rows(queries.booking_case_files(spark, sample.path)) == expected


def test_bank_transfer_matching_reports_each_finding_type(spark, tmp_path):
    line_specs = {
        "a": (10, 0),
        "b": (21, -45),
        "c": (500, 0),
        "refund": (-3, None),
        "too old": (7, -46),
        "later": (8, 1),
    }
    lines = [
        line(line_id, "", amount, day_offset, batch=None, customer_number="K")
        for line_id, (amount, day_offset) in line_specs.items()
    ]
    lines += [line(f"twin {n}", "", 5, on=-n) for n in range(3)]
    lines += [
        line(
            f"broker {n:03d}",
            "",
            2**n / 100,
            -(n // 3),
            batch=None,
            customer_number="L",
        )
        for n in range(45)
    ]
    distant_pair_total = (1 + 2**41) / 100
    eleven_day_total = (2**36 - 2**3) / 100
    transfers_by_finding = {
        "EXPLAINED": [
            make_transfer(1, 28, " K "),
            make_transfer(3, distant_pair_total, "L"),
            make_transfer(4, eleven_day_total, "L"),
        ],
        "AMBIGUOUS": [make_transfer(2, 10, batch="B1")],
        "LINES_TAKEN": [make_transfer(5, 28, "K")],
        "NO_FITTING_SET": [make_transfer(6, 15, "K")],
        "NO_OPEN_LINES": [make_transfer(7, 10, "unknown")],
        "INCOMPLETE": [
            make_transfer(8, 10),
            make_transfer(9, None, "K"),
            make_transfer(10, 10, "K", on=None),
        ],
    }
    folder = Tables(
        lines,
        transfers=[
            transfer for group in transfers_by_finding.values() for transfer in group
        ],
    ).write(tmp_path)
    actual = queries.bank_transfer_matching(spark, folder).collect()

    expected = {
        transfer["lump_sum_id"]: finding
        for finding, group in transfers_by_finding.items()
        for transfer in group
    }
    assert {row.lump_sum_id: row.finding for row in actual} == expected
    matched_ids = defaultdict(set)
    for row in actual:
        matched_ids[row.lump_sum_id, row.fitting_sets].add(row.payment_batch_line_id)
    assert matched_ids[1, 1] == {"a", "b", "refund"} and matched_ids[2, 3] == {
        "twin 0",
        "twin 1",
    }
    assert matched_ids[3, 1] == {"broker 000", "broker 041"} and matched_ids[4, 1] == {
        f"broker {n:03d}" for n in range(3, 36)
    }


def test_subset_sum_counts_all_solutions_for_small_payer(spark, tmp_path):
    amounts, subset_counts = Random(0).choices([-7, 2, 3, 5, 11, 20], k=17), Counter(
        {0: 1}
    )
    for amount in amounts:
        subset_counts += Counter(
            {total + amount: count for total, count in subset_counts.items()}
        )
    lines = [line(str(i), "", amount) for i, amount in enumerate(amounts)]
    targets = range(-9, 150, 7)
    folder = Tables(
        lines,
        transfers=[make_transfer(target, target, batch="B1") for target in targets],
    ).write(tmp_path)
    actual = queries.bank_transfer_matching(spark, folder).collect()

    assert {row.lump_sum_id: row.fitting_sets for row in actual} == {
        target: subset_counts[target] for target in targets
    }
    assert (
        max(
            Counter(
                row.payment_batch_line_id for row in actual if row.line_total
            ).values()
        )
        == 1
    )


def test_transfer_matches_non_contiguous_lines_of_large_payer(spark, tmp_path):
    lines = [line(f"K {n:02d}", "", 2**n, customer_number="K") for n in range(21)]
    amount_overrides = {0: 1.01, 77: 2.02, 140: -4.04, 299: 8.08}
    lines += [
        line(f"L {n:03d}", "", amount_overrides.get(n, 20 + n), customer_number="L")
        for n in range(300)
    ]
    folder = Tables(
        lines,
        transfers=[make_transfer(1, 1 + 2 + 2**20, "K"), make_transfer(2, 7.07, "L")],
    ).write(tmp_path)
    actual = queries.bank_transfer_matching(spark, folder)

    expected_matches = {
        1: ["K 00", "K 01", "K 20"],
        2: [f"L {n:03d}" for n in amount_overrides],
    }
    assert rows(
        actual, "lump_sum_id", "payment_batch_line_id", "finding", "is_exhaustive"
    ) == Counter(
        (transfer_id, line_id, "EXPLAINED", True)
        for transfer_id, line_ids in expected_matches.items()
        for line_id in line_ids
    )
