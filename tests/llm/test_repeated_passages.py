"""Test word-level and byte-level substring deduplication against a brute-force index of every window."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import definitions, queries
from tallymark.llm.blocks import Blocks
from tallymark.llm.substring_dedup import doubling_lengths, remove_repeated_words
from tallymark.llm.suffix_array import SuffixArray
from tallymark.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    make_documents_df,
    query_duckdb,
    generate_edge_case_corpus,
    generate_text,
    load_sample_documents,
    load_sample_table,
)
from tests.support.comparison import assert_results_equal, rows


def brute_force(sequences: list[tuple], window: int) -> list[tuple]:
    """Return the ID, length, removed item count, removed spans and retained items for each sequence."""
    first_doc_id = {}
    for doc_id, items in sorted(
        sequence for sequence in sequences if sequence[0] is not None
    ):
        for i in range(len(items) - window + 1):
            first_doc_id.setdefault(items[i : i + window], doc_id)
    results = []
    for doc_id, items in sequences:
        removed_mask = [False] * len(items)
        for i in range(len(items) - window + 1):
            if doc_id is not None and first_doc_id[items[i : i + window]] < doc_id:
                removed_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(items)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = [
            item for item, is_removed in zip(items, removed_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(items),
                sum(removed_mask),
                tuple((run[0], run[-1] + 1) for run in runs),
                retained,
            )
        )
    return results


def encode_documents(documents) -> list[tuple]:
    return [(doc_id, (text or "").encode()) for doc_id, text in documents]


def collect_results(cleaned_df, length_column: str, content_column: str) -> Counter:
    records = cleaned_df.select(
        "doc_id", length_column, "n_removed", "removed_spans", content_column
    ).collect()
    return Counter(
        (*fields, tuple(map(tuple, spans)), content)
        for *fields, spans, content in records
    )


def test_word_query_matches_sql_definition(spark, realistic):
    expected = query_duckdb(
        definitions.REPEATED_WORD_WINDOWS_SQL,
        documents=load_sample_table(realistic.path, "documents"),
    )
    assert_results_equal(queries.repeated_word_windows(spark, realistic.path), expected)


def test_byte_query_matches_brute_force(spark, realistic):
    expected = Counter(
        (doc_id, length, num_removed, len(spans), sha256(bytes(retained)).hexdigest())
        for doc_id, length, num_removed, spans, retained in brute_force(
            encode_documents(load_sample_documents(realistic.path)), 50
        )
    )
    assert rows(queries.repeated_byte_strings(spark, realistic.path)) == expected


@pytest.mark.parametrize(("window", "first_level"), [(50, 13), (7, 1), (1, 13)])
def test_word_dedup_handles_edge_cases_across_blocks(spark, window, first_level):
    docs_df = make_documents_df(
        spark, generate_edge_case_corpus(), "block", "content", "n_words"
    )
    cleaned_df = remove_repeated_words(
        docs_df, window, first_level, block_bytes=3_000
    ).where("block = content")
    expected = brute_force(
        [
            (doc_id, tuple(data.split()))
            for doc_id, data in encode_documents(generate_edge_case_corpus())
        ],
        window,
    )
    expected_rows = Counter(
        (*row, b" ".join(retained).decode()) for *row, retained in expected
    )
    assert collect_results(cleaned_df, "n_words", "kept_text") == expected_rows


@pytest.mark.parametrize(
    ("window", "hot_anchor"), [(50, 50_000), (50, 4), (9, 20), (2, 500)]
)
def test_byte_dedup_handles_edge_cases_across_blocks(spark, window, hot_anchor):
    docs_df = make_documents_df(
        spark, generate_edge_case_corpus(), "block", "content", "n_bytes"
    )
    cleaned_df = remove_repeated_bytes(
        docs_df, window, block_bytes=3_000, hot_anchor=hot_anchor
    ).where("block = content")
    expected = brute_force(encode_documents(generate_edge_case_corpus()), window)
    assert collect_results(cleaned_df, "n_bytes", "kept_bytes") == Counter(
        (*row, bytes(retained)) for *row, retained in expected
    )


def test_detects_repeated_passage_at_end_of_long_text(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(Random(0), 500_000)} {'z' * 2_000_000} {passage}"),
            (2, f"Own\n{passage}"),
        ],
    )
    assert rows(remove_repeated_words(docs_df), "doc_id", "n_removed") == {
        (1, 0): 1,
        (2, 60): 1,
    }
    assert rows(remove_repeated_bytes(docs_df), "doc_id", "n_removed") == {
        (1, 0): 1,
        (2, len(passage)): 1,
    }


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    # In UTF-8, the leading characters share their second byte and the trailing characters share their first.
    docs_df = make_documents_df(spark, [(1, "©sharedè"), (2, "ésharedé")])
    assert rows(
        remove_repeated_bytes(docs_df, 5).where("doc_id = 2"), "kept_bytes"
    ) == {(b"\xc3\xa9",): 1}
    aligned_df = remove_repeated_bytes(docs_df, 5, whole_characters=True).where(
        "doc_id = 2"
    )
    assert rows(aligned_df, "n_removed", "kept_bytes") == {(6, "éé".encode()): 1}


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    calls, original_exchange = [], Blocks.exchange
    monkeypatch.setattr(
        Blocks, "exchange", lambda *args: calls.append(1) or original_exchange(*args)
    )
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(f"{doc_id}-{i}" for i in range(80))) for doc_id in range(3)],
    )

    assert rows(
        remove_repeated_words(docs_df, 50, first_level=1), "n_words", "n_removed"
    ) == {(80, 0): 3}
    assert doubling_lengths(1, 50) == [1, 2, 4, 8, 16, 32, 50] and len(calls) == 2


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(make_documents_df(spark, [])).isEmpty()
    assert rows(
        remove(make_documents_df(spark, [(1, None)])), "doc_id", "text", "n_removed"
    ) == {(1, None, 0): 1}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0é", min_size=1, max_size=12).map(str.encode),
        min_size=1,
        max_size=8,
    )
)
def test_suffix_array_matches_sorted_suffixes(strings):
    lengths = np.array([len(string) for string in strings])
    suffix_array = SuffixArray(
        np.frombuffer(b"".join(strings), np.uint8), lengths, wanted=lengths
    )
    suffixes = sorted(
        (string[start:] + b"\xff", i, start)
        for i, string in enumerate(strings)
        for start in range(len(string))
    )

    assert list(zip(suffix_array.strings, suffix_array.starts)) == [
        (i, start) for _, i, start in suffixes
    ]
    lcp_lengths = [
        len(commonprefix([left[0][:-1], right[0][:-1]]))
        for left, right in zip(suffixes, suffixes[1:])
    ]
    assert suffix_array.common_prefixes().tolist() == [0, *lcp_lengths]
