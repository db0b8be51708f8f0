"""Skew-handling plans return the same results as the default plans and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tallymark.catalogue import discover_queries
from tallymark.matching import exact
from tallymark.matching.links import select_match_columns
from tallymark.operators.joins import null_safe_join, splittable_join
from tallymark.operators.limits import (
    MAX_LISTED_KEYS,
    MAX_PAIRS_PER_KEY,
    MAX_ROWS_PER_GROUP,
)
from tallymark.operators.rows import first_per_group
from tallymark.plans.reconciliation import Reconciliation
from tallymark.plans.reports import Reports
from tallymark.reports import batches
from tests.support.comparison import assert_results_equal, rows
from tests.support.footprint import count_exchanges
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

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("max_pairs", "max_listed"),
    [(0, 0), (100, 1000)],
    ids=["all crowded", "some crowded"],
)
def test_hot_reference_handling_preserves_results(
    spark, tangled, configure, max_pairs, max_listed
):
    configure(
        {MAX_PAIRS_PER_KEY.setting: max_pairs, MAX_LISTED_KEYS.setting: max_listed}
    )
    cascade = Reconciliation.from_folder(spark, tangled.path).cascade

    assert cascade.crowded
    assert_results_equal(
        cascade.all_matches, tangled.table("all_reconciliation_matches")
    )
    assert_results_equal(
        select_match_columns(cascade.exact_candidates),
        tangled.table("exact_match_candidates"),
    )
    variances = select_match_columns(cascade.variance_candidates, "variance_amount")
    assert_results_equal(variances, tangled.table("amount_variance_candidates"))
    assert_results_equal(
        batches.split(cascade.receipt_shares),
        tangled.table("payment_batch_receipt_summary"),
    )


def test_skewed_amount_handling_preserves_exact_matches(spark, tangled, configure):
    configure(
        {
            MAX_ROWS_PER_GROUP.setting: 20,
            MAX_PAIRS_PER_KEY.setting: 100,
            MAX_LISTED_KEYS.setting: 1,
        }
    )
    assert_results_equal(
        Reconciliation.from_folder(spark, tangled.path).cascade.exact_matches,
        tangled.table("exact_matches"),
    )


def test_unskewed_amounts_are_matched_in_one_shuffle(spark, tmp_path):
    folder = Tables(
        [line("L", make_invoice_ref(1))], [receipt("R", make_invoice_ref(1))]
    ).write(tmp_path)
    cascade = Reconciliation.from_folder(spark, folder).cascade
    linked_df = exact.with_links(
        cascade.lines, cascade.receipts, cascade.rules, cascade.crowded
    )
    assert (
        count_exchanges(linked_df, "receipt_line_id")
        == count_exchanges(linked_df, "payment_batch_line_id")
        == 1
    )
    assert rows(linked_df, "payment_batch_line_id", "receipt_line_id") == {
        ("L", "R"): 1
    }


@pytest.mark.usefixtures("shared_matching")
@pytest.mark.parametrize(
    "name", ["receipt_keys", "batch_line_detail", "open_balance_aging_queue"]
)
def test_large_group_handling_preserves_row_numbers(spark, tangled, configure, name):
    configure(
        {
            MAX_ROWS_PER_GROUP.setting: 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_results_equal(
        discover_queries()[name](spark, tangled.path), tangled.table(name)
    )


def test_single_hot_invoice_is_matched_without_join_explosion(spark, tmp_path):
    count = 30_000
    exact_lines = [line(f"equal{n:05d}", make_invoice_ref(1), 5) for n in range(count)]
    exact_receipts = [
        receipt(f"equal{n:05d}", make_invoice_ref(1), 5, status="Rejected")
        for n in range(count)
    ]
    variance_lines = [
        line(f"short{n:05d}", make_invoice_ref(1), 10 + n) for n in range(count)
    ]
    variance_receipts = [
        receipt(f"short{n:05d}", make_invoice_ref(1), 9.99 + n) for n in range(count)
    ]
    folder = Tables(
        exact_lines + variance_lines, exact_receipts + variance_receipts
    ).write(tmp_path)

    outcomes = Reconciliation.from_folder(spark, folder).outcomes
    ids_match = F.col("payment_batch_line_id") == F.col("receipt_line_id")
    assert set(rows(outcomes.groupBy("match_status", ids_match).count())) == {
        ("REJECTED", True, 1),
        ("AMOUNT_VARIANCE", True, count),
        ("CHECK", None, count - 1),
    }


def build_skewed_cancellation_tables(size: int) -> Tables:
    lines = [
        line(f"{amount}:{n}", res(1), amount)
        for amount in (-100, 45)
        for n in range(size)
    ]
    refund_fields = {"channel": ONLINE, "transaction_type": "Refund less fee"}
    receipts = [
        receipt(f"{n:04d}", make_token(1), -55, **refund_fields) for n in range(size)
    ]
    return Tables(
        lines,
        [*receipts, receipt("other", make_token(1), ref="S2")],
        [entry(make_token(1), 1)],
    )


@pytest.fixture(scope="module")
def trillion_pairs(tmp_path_factory) -> str:
    return build_skewed_cancellation_tables(10_000).write(
        tmp_path_factory.mktemp("trillion")
    )


def test_statuses_are_computed_without_materializing_cancellation_pairs(
    spark, trillion_pairs, reconcile
):
    run = reconcile(spark, trillion_pairs)
    assert rows(run.cascade.line_outcomes, "match_status", "receipt_line_id") == {
        ("CANCELLATION_FEE", "0000"): 20_000
    }
    assert rows(Reports(run).unlinked_receipts, "receipt_line_id") == {("other",): 1}


# Each of the 10**12 pairs produces two rows that sum to -55. Each receipt line appears in 10**8 pairs.
ROWS, TOTAL = 2 * 10**12, -55 * 10**12


def build_skewed_reference_tables(receipt_text: str, size: int = 1_500) -> Tables:
    return Tables(
        [line(str(n), make_invoice_ref(1)) for n in range(size)],
        [receipt(str(n), receipt_text) for n in range(size)],
    )


@pytest.mark.parametrize(
    ("name", "tables", "pairs"),
    [
        (
            "exact_match_candidates",
            lambda: build_skewed_reference_tables(make_invoice_ref(1)),
            1_500**2,
        ),
        (
            "near_reference_suggestions",
            lambda: build_skewed_reference_tables(make_invoice_ref(2)),
            1_500**2,
        ),
        (
            "cancellation_fee_pairs",
            lambda: build_skewed_cancellation_tables(100),
            100**3,
        ),
    ],
)
def test_hot_key_pairs_are_distributed_across_partitions(
    spark, tmp_path, configure, name, tables, pairs
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        }
    )
    pairs_df = discover_queries()[name](spark, tables().write(tmp_path))
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs and max(partition_sizes) < pairs / 5


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, numPartitions=8).select(
        "id", F.nullif(key, F.lit(-1)).alias("key")
    )


@pytest.mark.parametrize("join", [splittable_join, null_safe_join])
def test_skew_join_applies_between_aggregations_on_join_key(skewed, configure, join):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    joined_df = join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    )


def test_null_join_keys_are_distributed_across_partitions(skewed, configure):
    configure({**AGGRESSIVE_SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": False})
    null_skewed_df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    joined_df = splittable_join(
        null_skewed_df,
        skewed.groupBy("key").count(),
        ["key"],
        "left",
        scatter_nulls_by="id",
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("count"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 3_000


def test_first_per_group_applies_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in get_executed_plan(first_per_group(skewed, ["key"], ["id"])).split(
            "WindowGroupLimit"
        )[2]
    )


@pytest.mark.usefixtures("shared_matching")
@pytest.mark.parametrize("name", ["settlement_groups", "booking_case_files"])
def test_distributed_connected_components_equal_single_task_result(
    spark, realistic, configure, name
):
    single_task_rows = rows(discover_queries()[name](spark, realistic.path))
    configure({MAX_ROWS_PER_GROUP.setting: 50})
    assert rows(discover_queries()[name](spark, realistic.path)) == single_task_rows
