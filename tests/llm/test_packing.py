import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymark.llm import queries
from tallymark.llm.bins import best_fit_decreasing, lower_bound
from tallymark.llm.packing import assemble_sequences, pack_items
from tallymark.llm.token_pieces import ByteLevelTokenizer, tokenize_into_pieces
from tallymark.llm.word_cache import read_tokenizer_file
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_corpus,
    generate_text,
    load_sample_documents,
)
from tests.support.comparison import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'sé1à",
    "  ",
    " ",
    "\u0085",
    " ",
    "\x1c",
    "'ll",
    "word",
    "<|endoftext|>",
    "日",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file(None, "byte_bpe_50k.json").decode())


@pytest.fixture(scope="module")
def tokenizer(library) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(library.to_str())


def expected_pieces(library: Tokenizer, documents, max_length: int) -> list[tuple]:
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def test_query_matches_reference_ids_and_packs_no_worse_than_global_best_fit(
    spark, realistic, library
):
    packed_df = queries.packed_sequences(spark, realistic.path)
    expected = expected_pieces(library, load_sample_documents(realistic.path), 1024)
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")

    assert actual == Counter((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    assert validate_and_count_sequences(packed_df, 1024) <= count_best_fit_bins(
        [piece[3] for piece in expected], 1024
    )


def test_splits_packs_and_assembles_edge_case_and_long_texts(spark, library):
    documents = [
        *generate_edge_case_corpus(size=15),
        (1000, generate_text(Random(0), 40_000)),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, documents, "ids", "length"), max_length=64, end_id=2
    )
    assert rows(pieces_df) == Counter(expected_pieces(library, documents, 64))

    unpacked = Counter()
    for _, ids, doc_ids, offsets in assemble_sequences(
        pack_items(pieces_df, 64).placed
    ).collect():
        unpacked.update(
            zip(
                doc_ids,
                (
                    part.tobytes()
                    for part in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
                ),
            )
        )
    assert unpacked == rows(pieces_df, "doc_id", "ids")


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(spark):
    rng = Random(1)
    items_df = spark.createDataFrame(
        [(rng.randint(1, 999),) for _ in range(3_000)], "length long"
    )
    baseline, exchanged = (
        pack_items(items_df, 1000, partition_items=150, max_exchanges=limit)
        for limit in (0, 4)
    )
    certificates = exchanged.certificates.collect()
    sequences_saved = sum(
        row.sequences_in - row.sequences for row in certificates if row.exchange
    )

    assert all(
        row.lower_bound <= row.sequences <= row.sequences_in for row in certificates
    )
    assert (
        validate_and_count_sequences(baseline.placed, 1000)
        - validate_and_count_sequences(exchanged.placed, 1000)
        == sequences_saved
        > 0
    )


def test_packing_handles_edge_cases_and_preserves_columns(spark):
    items_df = spark.createDataFrame([(None,), (0,), (5,), (5,), (10,)], "length int")
    packed_df = pack_items(
        items_df.withColumns({"item": F.lit("own"), "offset": F.lit("own")}), 10
    ).placed

    assert validate_and_count_sequences(packed_df, 10) == 2 and rows(
        packed_df, "item"
    ) == {("own",): 5}
    assert pack_items(
        tokenize_into_pieces(make_documents_df(spark, []), 10, 2), 10
    ).placed.isEmpty()
    with pytest.raises(Exception, match="Lengths must be 0 to 9"):
        pack_items(items_df, 9)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_per_word_encoding_matches_reference_tokenizer(library, tokenizer, text):
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def count_optimal_bins(
    lengths: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    options = {
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate(free_space)
        if space >= first
    }
    return min(
        count_optimal_bins(rest, option, capacity)
        for option in {*options, (*free_space, capacity - first)}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.sampled_from([20, 21]))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lower_bound(np.array(lengths), capacity)
        <= count_optimal_bins(lengths, (), capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([35] * 10, 5), ([51] * 7, 7), ([70, 70, 31, 31, 31], 3)]
)
def test_lower_bound_accounts_for_individual_item_lengths(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins
