"""Evaluate models on held-out data and check for data leakage past the cutoff date."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymark.learning import clearance, decisions, queries
from tallymark.sources.tables import read_table
from tests.support.comparison import rows
from tests.support.tables import (
    Tables,
    day,
    make_invoice_ref,
    line,
    make_timestamp,
    receipt,
)

pytestmark = pytest.mark.usefixtures("shared_matching")

LINE = "payment_batch_line_id"
RECEIPT = "receipt_line_id"


def get_latest_decisions(sample, cutoff: datetime) -> dict[str, str]:
    decision_notes = sample.db.table("review_notes").filter(
        f"decision IS NOT NULL AND noted_at < '{cutoff}'"
    )
    return dict(
        decision_notes.order("noted_at, note_id").select(f"{LINE}, decision").fetchall()
    )


def test_suggested_decisions_beat_majority_class_baseline_on_holdout(spark, realistic):
    train_labels = get_latest_decisions(realistic, datetime(2026, 6, 1))
    final_labels = get_latest_decisions(realistic, datetime(2100, 1, 1))
    suggestions = queries.review_decision_suggestions(spark, realistic.path).collect()
    unmatched_ids = {
        row[LINE]
        for row in realistic.records("line_outcomes")
        if row["match_status"] != "MATCH"
    }
    assert sorted(row[LINE] for row in suggestions) == sorted(
        unmatched_ids - train_labels.keys()
    )
    assert all(0 < row.confidence <= 1 for row in suggestions)

    holdout_pairs = [
        (row.suggested_decision, final_labels[row[LINE]])
        for row in suggestions
        if row[LINE] in final_labels
    ]
    ((majority_class, _),) = Counter(train_labels.values()).most_common(1)
    accuracy = np.mean([prediction == label for prediction, label in holdout_pairs])
    assert (
        accuracy
        > np.mean([majority_class == label for _, label in holdout_pairs]) + 0.10
    )


def test_suggests_rarest_of_many_classes_when_features_match(spark, tmp_path):
    examples = [(f"DECISION_{i % 60}", 100) for i in range(60 * 20)] + [
        ("RAREST", -100)
    ] * 16
    lines = [line(str(i), "", amount) for i, (_, amount) in enumerate(examples)]
    notes = [
        {"note_id": i, LINE: str(i), "noted_at": make_timestamp(0), "decision": label}
        for i, (label, _) in enumerate(examples)
    ]
    folder = Tables([*lines, line("undecided", "", -100)], notes=notes).write(tmp_path)
    suggestions = queries.review_decision_suggestions(spark, folder)
    assert rows(suggestions) == {("undecided", "MISSING_REFERENCE", "RAREST", 1.0): 1}


def test_ignores_notes_on_or_after_cutoff(spark, tangled, reconcile):
    run = reconcile(spark, tangled.path)
    notes = read_table(spark, tangled.path, "review_notes")
    earlier_notes = notes.where(F.to_date("noted_at") < day(1)).repartition(3)
    assert rows(decisions.suggest_decisions(run, notes, day(1))) == rows(
        decisions.suggest_decisions(run, earlier_notes, day(1))
    )


def test_suggestions_are_null_without_training_data(spark, tangled):
    suggestions = queries.review_decision_suggestions(
        spark, tangled.path, date(2000, 1, 1)
    )
    assert set(rows(suggestions, "suggested_decision", "confidence")) == {(None, None)}


def test_clearance_scores_meet_auc_threshold_without_data_leakage(
    spark, realistic, reconcile
):
    scores = queries.open_line_clearance_scores(spark, realistic.path)
    cleared_ids = {
        row[LINE]
        for row in realistic.records("line_outcomes")
        if row["match_status"] == "MATCH"
    }
    scores_by_label = defaultdict(list)
    for row in scores.collect():
        scores_by_label[row[LINE] in cleared_ids].append(row.clear_probability)
    assert (
        np.sign(np.subtract.outer(scores_by_label[True], scores_by_label[False])).mean()
        + 1
    ) / 2 > 0.8

    run = reconcile(spark, realistic.path)
    point_in_time_scores = clearance.predict_clearance(
        run.exports.known_by(day(0)), run.rules, day(0)
    )
    assert rows(point_in_time_scores) == rows(scores)


def test_clearance_probability_defaults_to_half_without_history(spark, tmp_path):
    folder = Tables(
        [
            line("new", make_invoice_ref(1)),
            line("blank", None, None, None, None, None, None),
        ]
    ).write(tmp_path)
    assert rows(
        queries.open_line_clearance_scores(spark, folder), "clear_probability"
    ) == {(0.5,): 2}


def test_forecast_equals_least_squares_fit(spark, tmp_path):
    daily_counts = np.random.default_rng(0).integers(0, 4, 17)
    receipts = [
        receipt(f"{t}-{n}", "", 2.5, on=t)
        for t, count in enumerate(daily_counts)
        for n in range(count)
    ]
    forecast = queries.daily_receipt_forecast(
        spark, Tables(receipts=receipts).write(tmp_path), day(0), day(16), 9
    )

    design_matrix = np.array([[*np.eye(7)[t % 7], t] for t in range(17 + 9)])
    expected = design_matrix[17:] @ np.linalg.lstsq(design_matrix[:17], daily_counts)[0]
    actual = forecast.orderBy("forecast_date").collect()
    assert [row.expected_lines for row in actual] == pytest.approx(expected)
    assert [row.expected_amount for row in actual] == pytest.approx(2.5 * expected)
