from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import queries
from tallymark.llm.corpus import read_toxicity_training_labels
from tallymark.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from tallymark.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_table,
)
from tests.support.comparison import rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words stand in for toxic language.
TOXIC_PHRASE = "blorg snarf"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 40)} {TOXIC_PHRASE * (doc_id % 5 == 0)} {generate_text(rng, 9)}"
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*enumerate(texts), (900, None)], "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents(spark, realistic):
    # Use sf0.1 because the smaller sample has too few held-out toxic documents for meaningful metrics.
    data_dir = str(Path(realistic.path).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"]
        for row in load_sample_table(data_dir, "labels").to_pylist()
    }
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in eval_rows]
    ).T

    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.02
    training_ids = {
        row.doc_id for row in read_toxicity_training_labels(spark, data_dir).collect()
    }
    assert training_ids == labels.keys() - {
        row.doc_id for row in scored_rows if row.held_out
    }


def test_detects_all_toxic_passages_in_long_text(spark, model):
    clean_text = generate_text(Random(1), 200_000)
    (row,) = score_toxicity(
        make_documents_df(
            spark, [(1, f"{clean_text} «BLORG»—snarf! {clean_text} {TOXIC_PHRASE}")]
        ),
        model,
    ).collect()
    assert row.predicted == 1
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (200_000, 200_002),
        (400_002, 400_004),
    ]


def test_scores_edge_case_texts_as_non_toxic_and_preserves_columns(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            *((1, text) for text in EDGE_CASE_TEXTS),
            (None, TOXIC_PHRASE),
            (None, TOXIC_PHRASE),
        ],
        "score",
        "lang",
    )
    scored_df = score_toxicity(docs_df, model)
    assert rows(scored_df, "doc_id", "predicted", "lang") == {
        (1, 0, "own"): len(EDGE_CASE_TEXTS),
        (None, 1, "own"): 2,
    }
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, [(1, "calm"), (2, TOXIC_PHRASE)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert rows(scored_df, "predicted") == {(0,): 2}


def find_max_scoring_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    best_score, _, best_start, best_end = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_segments(scores, start, best_start),
            (best_start, best_end),
            *find_max_scoring_segments(scores, best_end, end),
        ]
        if best_score > 0
        else []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_segments = [
        Segment(i, i + 1, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert [
        segment[:2] for segment in find_maximal_segments(positive_segments)
    ] == find_max_scoring_segments(scores, 0, len(scores))


def test_extreme_value_fit_recovers_exponential_tail():
    scores = np.random.default_rng(0).exponential(1 / 2, 100_000)
    distribution = ExtremeValueLaw.fit(len(scores), scores.sum(), tokens=10_000_000)
    assert (distribution.decay, np.exp(distribution.log_rate)) == pytest.approx(
        (2, 0.01), rel=0.15
    )
