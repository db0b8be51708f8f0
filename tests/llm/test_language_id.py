from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import queries
from tallymark.llm.automata import build_suffix_automaton
from tallymark.llm.language_id import (
    fit_languages,
    identify_languages,
    count_phrases,
    sample_passages,
)
from tests.llm.support import make_documents_df, generate_text, load_sample_table
from tests.support.comparison import rows

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages that share an alphabet.
SYLLABLES = {"ka": "ka lo mi tu", "ak": "akt olm iu"}


@pytest.fixture(scope="module")
def languages(spark):
    rng = Random(0)
    texts = [
        (lang, generate_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(100)
    ]
    edge_cases = [
        ("tiny", "al"),
        (None, "unlabelled"),
        ("blank", None),
        ("digits", "123"),
    ]
    return fit_languages(
        spark.createDataFrame(texts + edge_cases, LABELLED_SCHEMA), sample_chars=20_000
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, realistic, tmp_path
):
    documents = load_sample_table(realistic.path, "documents").to_pylist()
    predictions = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, realistic.path).collect()
    }
    held_out = [doc for doc in documents if predictions[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.95
    )

    for doc in held_out:
        doc["lang"] = "wrong"
    pq.write_table(pa.Table.from_pylist(documents), tmp_path / "documents.parquet")
    assert {
        row.doc_id: row
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    } == predictions


def test_reference_texts_stay_within_per_language_sample_budget(languages):
    assert [language.name for language in languages] == ["ak", "ka", "tiny"]
    assert max(language.reference_chars for language in languages) < 20_000 / 5 * 1.01


def test_each_language_fills_sample_budget_or_uses_all_available_text(spark):
    # Synthetic test data.
    texts = [
        ("long", generate_text(Random(2), 20_000, SYLLABLES["ka"])),
        ("rare", "a" * 400 + "😀\n" * 200 + "end"),
    ]
    texts += [("short", f"olm {i}") for i in range(5_000)]
    models = fit_languages(
        spark.createDataFrame(texts, LABELLED_SCHEMA), sample_chars=15_000
    )

    sizes = {language.name: language.reference_chars for language in models}
    assert sizes == {"long": 5_000, "short": 5_000, "rare": 803 + len("\n\n")}


@pytest.mark.parametrize("count", [1, 300])
def test_samples_distinct_passages_with_smallest_hashes_per_language(spark, count):
    passages = spark.range(60_000, numPartitions=7).selectExpr(
        "CASE WHEN id < 5 THEN 'rare' WHEN id < 20000 THEN 'copied' ELSE 'large' END AS lang",
        "string(if(lang = 'copied', id % 3, id)) AS passage",
    )
    sorted_by_hash = sorted(
        set(passages.selectExpr("xxhash64(passage)", "lang", "passage").collect())
    )
    sampled = sample_passages(passages, count).orderBy("rank").collect()

    for lang in ("rare", "copied", "large"):
        expected = [row.passage for row in sorted_by_hash if row.lang == lang][:count]
        assert [row.passage for row in sampled if row.lang == lang] == expected


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, languages):
    rng = Random(1)
    mixed_text = f"{generate_text(rng, 5_000, SYLLABLES['ak'])} {generate_text(rng, 400_000, SYLLABLES['ka'])}"
    documents = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "OLMAKT IU"),
        (None, "OLMAKT IU"),
        (4, mixed_text),
    ]
    predictions = identify_languages(
        make_documents_df(spark, documents, "score", "lang"), languages
    )

    assert rows(predictions.where("score = 0"), "doc_id", "lang_pred") == {
        (1, "und"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
    }
    high_confidence = predictions.where("score BETWEEN 0.9 AND 1")
    assert rows(high_confidence, "doc_id", "lang_pred", "lang") == {
        (None, "ak", "own"): 2,
        (4, "ka", "own"): 1,
    }


def test_handles_ties_empty_training_set_and_empty_input(spark):
    tied_models = fit_languages(
        spark.createDataFrame([("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    no_models = fit_languages(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = make_documents_df(spark, [(1, "same")])

    assert rows(identify_languages(docs, tied_models), "lang_pred", "score") == {
        ("a", 0.5): 1
    }
    assert rows(identify_languages(docs, no_models), "lang_pred", "score") == {
        ("und", 0.0): 1
    }
    assert identify_languages(make_documents_df(spark, []), tied_models).collect() == []


@settings(deadline=None, database=None)
@given(
    st.text("abé", min_size=1, max_size=40),
    st.lists(st.text("abé😀", max_size=40), min_size=1, max_size=4),
)
def test_count_phrases_matches_naive_greedy_longest_match(reference, texts):
    def count_phrases_naive(text: str) -> int:
        match_length = max(
            (size for size in range(1, len(text) + 1) if text[:size] in reference),
            default=1,
        )
        return 1 + count_phrases_naive(text[match_length:]) if text else 0

    assert count_phrases(pa.array(texts), [build_suffix_automaton(reference)])[
        :, 0
    ].tolist() == list(map(count_phrases_naive, texts))
