"""Check that jobs minimize shuffles of matched lines and their receipts when nearly all lines match exactly."""

from datetime import date

import pytest

from tallymark.catalogue import discover_queries
from tallymark.operators.limits import MAX_FILES_PER_TASK
from tallymark.operators.staging import stage_cobucketed
from tallymark.plans.layers import Layers
from tallymark.plans.reconciliation import Reconciliation
from tallymark.plans.scope import LINK_KEYS, Scope
from tallymark.plans.timeline import Timeline
from tallymark.sources.stored import KeyedTable
from tests.support import footprint
from tests.support.tables import (
    ONLINE,
    Tables,
    day,
    entry,
    make_invoice_ref,
    line,
    receipt,
    res,
    make_token,
)

QUERIES = discover_queries()
PAID = 2_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    paid_ids = range(1, PAID + 1)
    lines = [line(f"L{n}", res(n), 100 + n, channel=ONLINE) for n in paid_ids]
    receipts = [
        receipt(f"R{n}", make_token(n), 100 + n, channel=ONLINE) for n in paid_ids
    ]
    lines += [
        line("open", make_invoice_ref(1), 20),
        line("cleared", make_invoice_ref(2), 30),
    ]
    receipts += [
        receipt("late", make_invoice_ref(2), 30, exported=5),
        receipt("refused", make_invoice_ref(3), 40, status="Rejected"),
    ]
    return Tables(lines, receipts, [entry(make_token(n), n) for n in paid_ids]).write(
        tmp_path_factory.mktemp("mostly-paid")
    )


@pytest.fixture
def passes(spark):
    """Return a function that counts an action's full shuffle passes, where one pass is ``PAID`` shuffled rows."""
    return lambda action: footprint.count_shuffled_rows(spark, action) // PAID


@pytest.fixture
def passes_after_matching(spark, folder, passes, shared_matching):
    assert Reconciliation.from_folder(spark, folder).cascade.open_lines.count() == 1
    return lambda query_name: passes(
        lambda: QUERIES[query_name](spark, folder).collect()
    )


def test_line_outcomes_do_not_shuffle_exactly_matched_lines(spark, folder, passes):
    cascade = Reconciliation.from_folder(spark, folder).cascade
    assert passes(lambda: cascade.line_outcomes.collect()) == 0
    assert cascade.exactly_matched.count() == PAID + 1


@pytest.mark.parametrize("files_per_task", [1, 512])
def test_cobucketed_dataframes_join_without_shuffle(spark, configure, files_per_task):
    configure({MAX_FILES_PER_TASK.setting: files_per_task})
    left_df, right_df = stage_cobucketed(
        ["id"], 3, left=spark.range(50), right=spark.range(40, 90)
    )
    joined_df = left_df.join(right_df, "id")
    assert footprint.count_exchanges(joined_df, "id") == 0
    assert sorted(row.id for row in joined_df.collect()) == list(range(40, 50))


def test_receipt_lines_join_links_and_text_columns_without_shuffle(
    passes_after_matching,
):
    assert passes_after_matching("reconciled_receipt_lines") == 0


def test_replay_reuses_resolved_receipts_without_shuffle(spark, folder, passes):
    timeline = Timeline.from_folder(spark, folder)
    assert passes(lambda: timeline.cascade_at(day(0)).open_lines.collect()) == 0


def test_replay_uses_reservation_mappings_as_of_cutoff(spark, tmp_path):
    mapping = [
        entry(make_token(1), 1, exported=2),
        entry(make_token(1), 2, exported=4),
        entry(make_token(1), 1, exported=5),
    ]
    tables = Tables(
        [], [receipt("R", make_token(1), channel=ONLINE, exported=1)], mapping
    )
    timeline = Timeline.from_folder(spark, tables.write(tmp_path))
    for cutoff, expected in {
        day(0): [],
        day(1): [0],
        day(2): [1],
        day(4): [1, 2],
        date.max: [1, 2],
    }.items():
        receipts = timeline.cascade_at(cutoff).receipts.collect()
        assert sorted(int(row.reservation_ref or 0) for row in receipts) == expected


def test_balance_history_stages_receipts_once_and_skips_matched_lines(spark, folder):
    staged_before = footprint.staged(spark)
    history = QUERIES["open_balance_history"](spark, folder, [day(0), day(5)]).collect()
    stage_labels = [
        name.rsplit("-", 1)[0] for name in footprint.staged(spark) - staged_before
    ]
    assert {row.as_of_date: row.open_line_count for row in history} == {
        day(0): 2,
        day(5): 1,
    }
    assert (stage_labels.count("records"), stage_labels.count("linked-lines")) == (1, 0)


def test_mapping_update_does_not_shuffle_unaffected_receipts(passes_after_matching):
    assert passes_after_matching("mapping_update_impact") == 0


def test_decision_suggestions_add_no_shuffle_passes_beyond_diagnosis(
    passes_after_matching,
):
    assert passes_after_matching(
        "review_decision_suggestions"
    ) == passes_after_matching("open_line_diagnosis")


def test_upserts_merge_on_read_without_shuffling_base_table(spark, tmp_path, passes):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(PAID).selectExpr("id", "'old' AS state"))
    table.upsert(spark.range(3).selectExpr("id", "'new' AS state"))
    assert passes(lambda: table.read().collect()) == 0
    assert dict(table.read().groupBy("state").count().collect()) == {
        "old": PAID - 3,
        "new": 3,
    }


def test_scope_is_computed_without_shuffling_history(spark, passes):
    history_df = spark.range(PAID).selectExpr(
        "id", f"array(id DIV 2, -1 - id) AS {LINK_KEYS}"
    )
    scoped_rows = []
    new_df = history_df.where("id = 4")
    assert (
        passes(
            lambda: scoped_rows.extend(
                Scope.around(new_df, history_df).restrict(history_df).collect()
            )
        )
        == 0
    )
    assert sorted(row.id for row in scoped_rows) == [4, 5]


def test_reanalysis_fetches_columns_only_for_changed_lines(spark, folder, passes):
    changed_df = QUERIES["historical_reanalysis"](spark, folder)
    assert passes(changed_df.collect) == 0
    assert [
        (row.payment_batch_line_id, row.receipt_line_after)
        for row in changed_df.collect()
    ] == [("cleared", "late")]


def test_rule_change_does_not_shuffle_lines_matched_under_both_rule_sets(
    passes_after_matching,
):
    assert passes_after_matching("rule_change_impact") == 0


def test_diagnosis_does_not_shuffle_unrelated_receipts_or_mappings(
    passes_after_matching,
):
    assert passes_after_matching("open_line_diagnosis") == 0


def test_receipt_line_detail_shuffles_only_for_row_numbering(passes_after_matching):
    assert passes_after_matching("receipt_line_detail") == 1


def test_exported_exceptions_reuse_resolved_receipts(spark, folder, reconcile, passes):
    exceptions = Layers(reconcile(spark, folder))["receipt_exception_classification"]
    assert passes(exceptions.collect) == 0
    assert [
        (row.receipt_line_id, row.your_reference) for row in exceptions.collect()
    ] == [("refused", make_invoice_ref(3))]


@pytest.mark.usefixtures("shared_matching")
def test_grand_totals_aggregate_detail_rows_without_full_shuffle(spark, folder, passes):
    assert passes(QUERIES["receipt_breakdown_total"](spark, folder).collect) == 0


@pytest.mark.usefixtures("shared_matching")
def test_references_without_near_matches_are_not_shuffled_once_per_digit(
    spark, tmp_path, passes
):
    correct_ref = "123456789012"
    transpositions = [
        correct_ref[:i] + correct_ref[i + 1] + correct_ref[i] + correct_ref[i + 2 :]
        for i in range(11)
    ]
    substitutions = [
        correct_ref[:i] + str(9 - int(correct_ref[i])) + correct_ref[i + 1 :]
        for i in range(12)
    ]
    lines = [
        line(mistyped_ref, make_invoice_ref(int(mistyped_ref)))
        for mistyped_ref in transpositions + substitutions
    ]
    lines += [line(f"L{n}", make_invoice_ref(n * 7_919_007)) for n in range(PAID)]
    data_dir = Tables(lines, [receipt("R", make_invoice_ref(int(correct_ref)))]).write(
        tmp_path
    )
    suggestions = []
    assert Reconciliation.from_folder(
        spark, data_dir
    ).cascade.open_lines.count() == len(lines)
    assert (
        passes(
            lambda: suggestions.extend(
                QUERIES["near_reference_suggestions"](spark, data_dir).collect()
            )
        )
        == 1
    )
    assert sorted(row.payment_batch_line_id for row in suggestions) == sorted(
        transpositions + substitutions
    )
