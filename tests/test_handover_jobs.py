"""Tests for the export manifest and the escalation register."""

import csv
from collections import defaultdict
from decimal import Decimal

from tallymark import definitions
from tallymark.jobs import queries
from tallymark.period import AS_OF
from tests.support.comparison import rows
from tests.support.faults import stopped_before_commit_of
from tests.support.tables import Tables, day, make_invoice_ref, line, receipt

EXPECTED_EXCEPTIONS_SQL = """
    SELECT 'HIGH_VALUE', market_code, payment_batch_line_id, line_total FROM ({0}) WHERE is_material
    UNION ALL SELECT 'AGED', market_code, payment_batch_line_id, line_total FROM ({0}) WHERE is_aged
    UNION ALL SELECT 'MISSING_MAPPING', market_code, gateway_token, gross_amount FROM ({1}) WHERE escalate
    UNION ALL SELECT 'UNEXPLAINED_VARIANCE', market_code, payment_batch_line_id, variance_amount FROM ({2})
        WHERE escalate
    UNION ALL SELECT 'REJECTED_UNPAID', market_code, receipt_line_id, gross_amount FROM ({3})
    UNION ALL SELECT 'ALLOCATED_CHARGEBACK', market_code, receipt_line_id, gross_amount FROM ({4})
        WHERE finding = 'ALLOCATED'
"""
CONTROLS = (
    "material_or_aged_open_items",
    "missing_gateway_mappings",
    "amount_variance_review",
    "rejected_without_later_payment",
    "chargebacks_on_allocated_payments",
)


def read_exports_without_spark(export_dir) -> dict[tuple[str, str], list[dict]]:
    def read_csv(path) -> list[dict]:
        with (export_dir / path).open(encoding="utf-8", newline="") as file:
            return list(csv.DictReader(file))

    exports = defaultdict(list)
    for manifest_entry in read_csv("manifest.csv"):
        exports[manifest_entry["consumer"], manifest_entry["export_name"]] += read_csv(
            manifest_entry["path"]
        )
    return exports


def test_first_run_escalates_findings_for_all_six_triggers(spark, tangled):
    expected = tangled.db.sql(
        EXPECTED_EXCEPTIONS_SQL.format(*map(definitions.definition, CONTROLS))
    ).fetchall()
    assert len({trigger for trigger, *_ in expected}) == 6
    actual = queries.escalation_register(spark, tangled.path, run_dates=[AS_OF])
    assert rows(actual) == {(*item, AS_OF, AS_OF, None): 1 for item in expected}


def test_escalations_are_raised_cleared_and_reopened_across_failures_and_reruns(
    spark, tmp_path
):
    lines = [
        line("stays", make_invoice_ref(1), 2_000, market=None),
        line("paid", make_invoice_ref(2), 2_000),
        line("ousted", make_invoice_ref(3), 2_000),
        line("a rival", make_invoice_ref(3), 2_000, exported=2),
        line("new", make_invoice_ref(4), 1_500.01, exported=2),
        line("small", make_invoice_ref(5), 1_500),
    ]
    data_dir = Tables(
        lines, [receipt(str(n), make_invoice_ref(n), 2_000, exported=1) for n in (2, 3)]
    ).write(tmp_path / "data")

    def run_job(*day_offsets: int):
        return queries.escalation_register(
            spark, data_dir, str(tmp_path), list(map(day, day_offsets)), Decimal(1_500)
        )

    run_job(0)
    with stopped_before_commit_of("register"):
        run_job(1)
    assert rows(run_job(0, 1, 2, 2)) == {
        ("HIGH_VALUE", None, "stays", 2_000, day(0), day(2), None): 1,
        ("HIGH_VALUE", "GB", "paid", 2_000, day(0), day(0), day(1)): 1,
        ("HIGH_VALUE", "GB", "ousted", 2_000, day(0), day(2), None): 1,
        ("HIGH_VALUE", "GB", "new", Decimal("1500.01"), day(2), day(2), None): 1,
    }
