"""Tests for receipt correction files, mapping updates and operational adjustments."""

import pytest
from pyspark.sql import functions as F

from tallymark.jobs import adjustments, queries
from tallymark.jobs.mapping_updates import MappingStore
from tallymark.jobs.receipt_corrections import CorrectedReceiptStore
from tallymark.operators.limits import MAX_ROWS_PER_GROUP
from tallymark.sources.schemas import RECEIPT_LINE
from tallymark.sources.tables import read_table
from tests.support.comparison import assert_results_equal, rows
from tests.support.tables import day, line, receipt


@pytest.mark.usefixtures("shared_matching")
@pytest.mark.parametrize(
    "name",
    [
        "load_receipt_files",
        "merge_receipt_corrections",
        "apply_mapping_updates",
        "apply_operational_adjustments",
    ],
)
def test_job_matches_sql_definition(spark, sample, name):
    assert_results_equal(getattr(queries, name)(spark, sample.path), sample.table(name))


def record(**fields: str) -> str:
    return ",".join(
        {"receipt_line_id": "R1", **fields}.get(name, "") for name in RECEIPT_LINE.names
    )


def test_receipt_merge_is_idempotent_and_order_independent(spark, tangled, tmp_path):
    file_lines = read_table(spark, tangled.path, "receipt_file_lines")
    for landing_day in (1, 0, 1):
        store = CorrectedReceiptStore(spark, str(tmp_path))
        store.start_from(read_table(spark, tangled.path, "raw_receipts"))
        store.merge(file_lines.where(F.to_date("landed_at") == day(landing_day)))
    assert_results_equal(store.read(), tangled.table("merge_receipt_corrections"))


def test_mapping_updates_are_idempotent_and_order_independent(
    spark, realistic, tmp_path
):
    updates = read_table(spark, realistic.path, "mapping_updates")
    for parity in (1, 0, 1):
        store = MappingStore(spark, str(tmp_path))
        store.start_from(
            read_table(spark, realistic.path, "raw_gateway_reference_mapping")
        )
        store.apply(updates.where(F.col("update_id") % 2 == parity))
    assert_results_equal(store.read(), realistic.table("apply_mapping_updates"))

    audit_columns = ("update_id", "reason", "reviewer", "approval_date")
    assert rows(store.mapping.read().where("origin != 'FEED'"), *audit_columns) <= rows(
        updates, *audit_columns
    )
    rejected_updates = store.refused.read().collect()
    assert rejected_updates
    assert len({row.update_id for row in rejected_updates}) == len(rejected_updates)
    assert all(
        not (row[name] or "").strip(" ")
        for row in rejected_updates
        for name in row.lacks
    )


@pytest.mark.usefixtures("shared_matching")
def test_adjustments_match_sql_definition_when_group_limit_is_exceeded(
    spark, tangled, configure
):
    configure(
        {
            MAX_ROWS_PER_GROUP.setting: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    name = "apply_operational_adjustments"
    assert_results_equal(
        queries.apply_operational_adjustments(spark, tangled.path), tangled.table(name)
    )
