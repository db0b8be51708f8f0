"""Test WARC archiving and index lookups. All pages and URLs are synthetic."""

import gzip
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymark.llm import definitions, queries
from tallymark.llm.capture_index import CaptureIndex
from tallymark.llm.warc_format import url_key
from tallymark.llm.web_archive import WebArchive
from tests.llm.support import query_duckdb, load_sample_table
from tests.support.comparison import assert_results_equal, rows

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 6, 30, 12, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (5, "https://example.org/a", "<p>é</p>"),
    (3, "http://WWW.example.org:80/A#top", "<p>é</p>"),
    (3, "http://WWW.example.org:80/A#top", "<p>é</p>"),
    (None, "https://blog.example.org/", "<p>é</p>"),
    (None, "https://example.net/", "no id"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://example.org/ü b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (10, "http://[broken:port", "x" * 3_000_000),
]


def test_query_matches_sql_definition(spark, realistic):
    expected = query_duckdb(
        definitions.ARCHIVED_PAGES_SQL, pages=load_sample_table(realistic.path, "pages")
    )
    assert_results_equal(queries.archived_pages(spark, realistic.path), expected)


def test_edge_case_pages_match_sql_definition(spark, tmp_path):
    pages = pa.table(list(zip(*EDGE_CASE_PAGES)), ["page_id", "url", "html"])
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_results_equal(
        queries.archived_pages(spark, str(tmp_path)),
        query_duckdb(definitions.ARCHIVED_PAGES_SQL, pages=pages),
    )


def test_payloads_round_trip_through_standard_gzip_files(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, SCHEMA).withColumns(
        {"payload": F.lit(1), "first": F.lit(1)}
    )
    archive = WebArchive(spark, str(tmp_path / "with space"))
    archive.write(pages_df, NOON, min_revisit_bytes=1, block_lines=2)

    expected = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert rows(archive.read_urls(pages_df), "page_id", "payload") == expected
    blog_df = archive.read_prefixes(
        spark.createDataFrame([("org,example,",), ("com,",)], "prefix string")
    )
    assert rows(blog_df, "target_uri", "record_type", "refers_to") == {
        ("https://blog.example.org/", "revisit", 3): 1
    }
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert content.count(b"WARC-Date: 2026-06-30T12:00:00Z\r\n") == len(EDGE_CASE_PAGES)
    assert content.count(b"WARC/1.1\r\nWARC-Type: revisit\r\n") == 2


def test_empty_write_overwrites_existing_archive(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES[:1], SCHEMA)
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages_df, NOON)
    archive.write(pages_df.limit(0), NOON)
    assert archive.read_urls(pages_df).isEmpty()


def test_prefix_search_reads_only_matching_blocks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    lines = [
        *(f"host{i:03d} x" for i in range(400)),
        *(f"host200 {i}" for i in range(200)),
    ]
    index = CaptureIndex(tmp_path.as_uri())
    index.write(
        spark.createDataFrame([(line,) for line in lines], "line string"),
        block_lines=10,
    )

    prefixes = ["", "a", "host000 ", "host2", "host200 ", "host399", "host4", "z"]
    prefixes_df = spark.createDataFrame(
        [(prefix,) for prefix in prefixes], "prefix string"
    )
    assert rows(index.search(prefixes_df)) == {
        (p, line): 1 for p in prefixes for line in lines if line.startswith(p)
    }
    block_counts = rows(index.blocks(prefixes_df), "prefix")
    assert (block_counts[("a",)], block_counts[("host399",)]) == (
        0,
        1,
    ) and 20 < block_counts[("host200 ",)] < 25


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/a#b", "org,example)/a"),
        (
            "http://user@blog.example.org:8080?b=2&a=1",
            "org,example,blog:8080)/?a=1&b=2",
        ),
        ("no url", "no%20url"),
        (None, "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key
