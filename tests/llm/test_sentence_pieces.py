from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallymark.llm import queries
from tallymark.llm.piece_lattice import (
    BLANK,
    Lattice,
    Vocabulary,
    compute_boundary_states,
)
from tallymark.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tallymark.llm.word_cache import read_tokenizer_file
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_corpus,
    generate_text,
    load_sample_documents,
)

# Scores for a synthetic unigram vocabulary.
SCORES = {
    "a": -3.0,
    "b": -4.0,
    "ab": -5.0,
    "ba": -4.5,
    "aab": -6.0,
    "bab": -11.0,
    "abba": -7.0,
}


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, "piece_bpe_32k.model")
    )


def test_query_matches_sentencepiece_ids_and_round_trips(spark, realistic, library):
    actual = queries.sentence_piece_ids(spark, realistic.path).collect()
    expected = {
        doc_id: library.encode(text or "")
        for doc_id, text in load_sample_documents(realistic.path)
    }
    assert {row.doc_id: row.ids for row in actual} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)


@pytest.mark.parametrize(
    ("giant_bytes", "chunk_chars"), [(2**16, 512), (0, 5), (200, 64)]
)
def test_edge_case_token_ids_are_independent_of_chunking(
    spark, model, library, giant_bytes, chunk_chars
):
    documents = generate_edge_case_corpus(size=15)
    encoded_df = encode_pieces(
        make_documents_df(spark, documents, "ids", "giant", "row"),
        model,
        giant_bytes,
        chunk_chars,
    )
    actual = (
        decode_pieces(encoded_df, model, into="row")
        .select("doc_id", "ids", "row", "giant")
        .collect()
    )
    expected = Counter(
        (doc_id, tuple(library.encode(text or "")), text or "", "own")
        for doc_id, text in documents
    )
    assert (
        Counter((doc_id, tuple(ids), *rest) for doc_id, ids, *rest in actual)
        == expected
    )


def test_encodes_long_text_without_spaces_in_chunks(spark, model, library):
    text = generate_text(Random(0), 100_000).replace(" ", "")
    assert encode_pieces(
        make_documents_df(spark, [(1, text)]), model
    ).first().ids == library.encode(text)


def test_decodes_edge_case_token_ids(spark, model):
    edge_cases = [None, [], [1, 264, 2], [264, None, 99_999], [3 + 0xC3]]
    ids_df = spark.createDataFrame([(ids,) for ids in edge_cases], "ids array<int>")
    assert [row.text for row in decode_pieces(ids_df, model).collect()] == [
        "",
        "",
        "a",
        "a ⁇  ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(
    st.text(
        st.sampled_from("  ..=-aeinst\n")
        | st.characters(codec="utf-8", exclude_characters="▁"),
        min_size=1,
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(model, library, text):
    assert model.encode(pa.array([f" {text}"])).to_pylist() == [library.encode(text)]


@cache
def best_score(text: str) -> float:
    return max(
        (
            score + best_score(text[len(p) :])
            for p, score in SCORES.items()
            if text.startswith(p)
        ),
        default=0.0,
    )


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 7))
def test_lattice_scan_finds_optimal_unigram_path(text, width):
    vocabulary = Vocabulary(
        {piece: entry for piece, entry in zip(SCORES, enumerate(SCORES.values()))},
        [],
        False,
    )
    chunks = [
        (BLANK * 4 + text)[start : start + width + 8]
        for start in range(0, len(text), width)
    ]
    lattice = Lattice(vocabulary, pa.array(chunks), lead=4, width=width)
    states = np.array(compute_boundary_states(lattice.transfer_matrices()))
    pieces = [
        list(SCORES)[piece_id]
        for piece_id in lattice.backtrace(states[:-1], states[1:])[0]
    ]

    assert "".join(pieces) == text
    assert sum(map(SCORES.get, pieces)) == best_score(text)
