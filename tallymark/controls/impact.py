"""Impact analysis: compare reconciliation results before and after late data, mapping corrections or rule changes."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.controls.open_items import compute_aged_balances
from tallymark.functions.money import sum_or_zero
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.joins import sparse_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.parsing import receipt_lines
from tallymark.plans.cascade import Cascade
from tallymark.plans.reconciliation import Reconciliation
from tallymark.plans.timeline import Timeline
from tallymark.sources.rules import Rules
from tallymark.vocabulary import Status


def find_late_data_changes(timeline: Timeline, cutoff: date) -> DataFrame:
    """Return lines exported by ``cutoff`` whose status or matched receipt line changed with later exports."""
    earlier = timeline.cascade_at(cutoff)
    later = timeline.cascade_at(date.max)
    results = run_concurrently(
        timeline.exports.spark,
        [lambda: earlier.line_outcomes, lambda: later.line_outcomes],
    )
    before, after = (
        outcomes.select(LINE_ID, "match_status", RECEIPT_ID) for outcomes in results
    )
    same_receipt = F.col("receipt_line_before").eqNullSafe(F.col("receipt_line_after"))
    changed = _join_before_and_after(before, after).where(
        (F.col("status_before") != F.col("status_after")) | ~same_receipt
    )
    return sparse_join(
        earlier.lines, stage(changed, "changed-lines"), [LINE_ID]
    ).select(
        LINE_ID,
        "payment_batch_id",
        "transaction_date",
        "market_code",
        "line_total",
        "status_before",
        "status_after",
        "receipt_line_before",
        "receipt_line_after",
    )


def compute_balance_history(
    timeline: Timeline, as_of_dates: Iterable[date]
) -> DataFrame:
    """Compute point-in-time aged balances for each date, using only the data exported by that date."""

    def compute_snapshot(as_of: date) -> DataFrame:
        return compute_aged_balances(
            timeline.cascade_at(as_of, keeps_matches=False).open_lines, as_of
        )

    return union_all(
        run_concurrently(
            timeline.exports.spark,
            [partial(compute_snapshot, day) for day in set(as_of_dates)],
        )
    )


def compute_mapping_impact(
    run: Reconciliation,
    corrected_mapping: DataFrame,
    token_filter: KeyFilter | None = None,
) -> DataFrame:
    """Return lines whose status changes when the corrected mapping replaces the source mapping.

    If ``token_filter`` is given, only those tokens are remapped, which avoids resolving the other receipt lines again.
    """
    current = replace(run.cascade, keeps_matches=False)

    def recompute_unsettled_lines() -> DataFrame:
        raw_receipts = run.exports.receipts
        if token_filter:
            raw_receipts = KeyFilter.of(
                token_filter.possible(current.receipts), [RECEIPT_ID]
            ).possible(raw_receipts)
            updated = receipt_lines.resolve_for_matching(
                token_filter.possible(receipt_lines.stated_facts(raw_receipts)),
                corrected_mapping,
            )
            receipts = updated.unionByName(token_filter.excluded(current.receipts))
        else:
            receipts = receipt_lines.resolve_for_matching(
                receipt_lines.stated_facts(raw_receipts), corrected_mapping
            )
        return Cascade.over(
            current.lines, receipts, run.rules, run.buckets, keeps_matches=False
        ).unsettled_lines

    before, after = run_concurrently(
        run.exports.spark, [lambda: current.unsettled_lines, recompute_unsettled_lines]
    )
    return (
        _join_statuses(current.lines, before, after, "inner")
        .where("status_before != status_after")
        .select(
            LINE_ID,
            "payment_batch_id",
            "market_code",
            "reservation_ref",
            "line_total",
            "status_before",
            "status_after",
            (F.col("status_after") == Status.MATCH).alias("became_ready"),
        )
    )


def compute_rules_impact(run: Reconciliation, proposal: Rules) -> DataFrame:
    """Aggregate line counts and totals by market and by status under the current and proposed rules."""
    current = replace(run.cascade, keeps_matches=False)
    proposed = replace(current, rules=run.rules.amended(proposal))
    before, after = run_concurrently(
        run.exports.spark,
        [lambda: current.unsettled_lines, lambda: proposed.unsettled_lines],
    )
    transitions = _join_statuses(current.lines, before, after, "left").groupBy(
        "market_code", "status_before", "status_after"
    )
    return transitions.agg(
        F.count("*").alias("line_count"),
        sum_or_zero("line_total").alias("line_amount"),
        F.min(LINE_ID).alias("example_line_id"),
    )


def _join_statuses(
    lines: DataFrame, unsettled_before: DataFrame, unsettled_after: DataFrame, how: str
) -> DataFrame:
    """Join lines to their before and after statuses. An inner join excludes lines that match cleanly in both runs."""
    before = unsettled_before.select(
        LINE_ID, F.col("match_status").alias("status_before")
    )
    after = unsettled_after.select(LINE_ID, F.col("match_status").alias("status_after"))
    statuses = stage(before.join(after, LINE_ID, "full"), "statuses")
    lines_with_id = lines.where(F.isnotnull(LINE_ID))
    return sparse_join(lines_with_id, statuses, [LINE_ID], how).fillna(
        Status.MATCH, ["status_before", "status_after"]
    )


def _join_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two results on line id, keeping the status and receipt line from each."""

    def add_suffix(outcomes: DataFrame, suffix: str) -> DataFrame:
        return outcomes.withColumnsRenamed(
            {"match_status": f"status_{suffix}", RECEIPT_ID: f"receipt_line_{suffix}"}
        )

    return add_suffix(before, "before").join(
        add_suffix(after.select(LINE_ID, "match_status", RECEIPT_ID), "after"), LINE_ID
    )
