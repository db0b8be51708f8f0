from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymark.llm import definitions, queries
from tallymark.llm.exact_dedup import ExactDedupStream, sha256, deduplicate_exact
from tests.llm.support import (
    to_arrow_table,
    make_documents_df,
    query_duckdb,
    generate_edge_case_corpus,
    load_sample_table,
)
from tests.support.comparison import assert_results_equal, rows
from tests.support.faults import stopped_before_commit_of

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_duplicates_matches_reference_sql(spark, realistic):
    expected = query_duckdb(
        definitions.EXACT_DUPLICATES_SQL,
        documents=load_sample_table(realistic.path, "documents"),
    )
    assert_results_equal(queries.exact_duplicates(spark, realistic.path), expected)


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.substring(content, 1, 1)],
    ids=["sound", "colliding"],
)
def test_stream_matches_batch_result_after_restart(spark, tmp_path, digest):
    documents = generate_edge_case_corpus()
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def run_stream():
        return ExactDedupStream(
            spark, str(source_dir), str(tmp_path / "store"), digest
        ).run()

    pq.write_table(to_arrow_table(documents[::2]), source_dir / "first file.parquet")
    run_stream()
    pq.write_table(to_arrow_table(documents[1::2]), source_dir / "second.parquet")
    with stopped_before_commit_of("rows"):
        run_stream()

    expected = query_duckdb(
        definitions.EXACT_DUPLICATES_SQL, documents=to_arrow_table(documents)
    )
    assert_results_equal(
        run_stream().select(*RESULT_COLUMNS), expected.select(*RESULT_COLUMNS)
    )
    assert list(Path(tmp_path, "store/checkpoint/state").rglob("*.sst"))


def test_dedup_keeps_one_row_with_longest_raw_text_and_preserves_columns(spark):
    long_text = "word " * 400_000
    documents = [
        (1, "a b"),
        (2, " a\tb\n"),
        (2, " a\tb\n"),
        (3, "a  b "),
        (4, None),
        (5, ""),
        (6, long_text),
    ]
    docs = make_documents_df(
        spark,
        [*documents, (7, long_text.strip())],
        "digest",
        "locator",
        "row",
        "_metadata",
    )
    deduplicated = deduplicate_exact(docs)

    assert deduplicated.columns == docs.columns
    assert rows(deduplicated) == {
        (*document, *["own"] * 4): 1
        for document in [(2, " a\tb\n"), (4, None), (6, long_text)]
    }


def test_empty_input_returns_empty_result(spark, tmp_path):
    (tmp_path / "source").mkdir()
    assert (
        ExactDedupStream(spark, str(tmp_path / "source"), str(tmp_path / "store"))
        .run()
        .isEmpty()
    )
    assert deduplicate_exact(make_documents_df(spark, [])).isEmpty()
