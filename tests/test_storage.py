"""Tests for CSV files, versioned folders, stored tables and catalog tables."""

import csv
from pathlib import Path

import pytest

from tallymark.catalogue import discover_queries
from tallymark.operators.key_sets import KeySet
from tallymark.operators.limits import MAX_BROADCAST_KEYS
from tallymark.sources.rules import MAX_RULES, Rules
from tallymark.sources.stored import AppendOnlyTable, KeyedTable
from tallymark.sources.versions import VersionedFolder
from tests.support.comparison import rows
from tests.support.tables import ONLINE, Tables, add_file, day, receipt, make_token

KEY_VALUE_SCHEMA = "k string, v int"


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(InterruptedError), folder.publish() as uncommitted_path:
        spark.range(2).write.parquet(uncommitted_path)
        raise InterruptedError
    assert folder.current() == first_path

    with folder.publish() as second_path:
        spark.range(3).write.parquet(second_path)
    assert [(version.number, version.path) for version in folder.versions()] == [
        (0, first_path),
        (1, second_path),
    ]


def test_upsert_replaces_all_rows_per_key_across_snapshots(spark, tmp_path):
    steps = [
        ([("a", 1), ("a", 1), ("b", 1), (None, 1)], []),
        ([("a", 2), ("c", 2), ("c", 3)], ["b"]),
        ([(None, 3), ("b", 3)], ["b", "c"]),
        ([("c", 4)], [None]),
        ([], ["a"]),
    ]
    expected = []
    for upserted_rows, removed_keys in steps:
        table = KeyedTable(spark, str(tmp_path), ["k"], max_pending_changes=2)
        removed_keys_df = spark.createDataFrame(
            [(key, 0) for key in removed_keys], KEY_VALUE_SCHEMA
        )
        table.upsert(
            spark.createDataFrame(upserted_rows, KEY_VALUE_SCHEMA),
            removed_keys=removed_keys_df,
        )
        expected = [
            row
            for row in expected
            if row[0] not in [*removed_keys, *dict(upserted_rows)]
        ] + upserted_rows
        assert sorted(rows(table.read()).elements(), key=str) == sorted(
            expected, key=str
        )
    assert [version.kind for version in table.folder.versions()].count("snapshot") == 2
    assert rows(table.read(before=1)) == {("a", 1): 2, ("b", 1): 1, (None, 1): 1}


def test_small_changes_are_compacted_without_rewriting_large_history(spark, tmp_path):
    history_df = spark.range(50_000).selectExpr("CAST(id AS string) AS k", "0 AS v")
    keyed = KeyedTable(spark, str(tmp_path / "keyed"), ["k"], max_pending_changes=2)
    append_only = AppendOnlyTable(
        spark, str(tmp_path / "growing"), max_pending_changes=2
    )
    keyed.upsert(history_df)
    append_only.append(history_df, 0)
    for version in range(1, 6):
        change_df = spark.sql(f"SELECT '{version % 2}' AS k, {version} AS v")
        keyed.upsert(change_df, removed_keys=spark.sql(f"SELECT '{version + 1}' AS k"))
        assert rows(append_only.append(change_df, version)) == rows(change_df)

    assert rows(keyed.read().where("length(k) = 1")) == dict.fromkeys(
        zip("01789", [4, 5, 0, 0, 0]), 1
    )
    assert rows(append_only.read(), "v") == {
        (0,): 50_000,
        **{(version,): 1 for version in range(1, 6)},
    }
    for table in (keyed, append_only):
        folders = {file.split("/")[-2] for file in table.read().inputFiles()}
        assert len(folders) <= 3 and min(folders).startswith("0000000000")


def test_small_key_lookup_avoids_shuffle(spark, tmp_path, configure):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.upsert(
        spark.range(1_000).selectExpr("nullif(CAST(id AS string), '0') AS k", "0 AS v")
    )
    lookup_keys_df = spark.createDataFrame(
        [("7", 0), (None, 0), ("absent", 0)], KEY_VALUE_SCHEMA
    )
    result_df = table.read(only=KeySet.of(lookup_keys_df, ["k"]))

    assert rows(result_df) == {("7", 0): 1, (None, 0): 1}
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    configure({MAX_BROADCAST_KEYS.setting: 2})
    assert rows(table.read(only=KeySet.of(lookup_keys_df, ["k"]))) == rows(result_df)


def test_job_reads_only_required_tables(spark, tmp_path):
    add_file(tmp_path, "raw_receipts", [receipt("R", make_token(1), channel=ONLINE)])
    add_file(tmp_path, "raw_gateway_reference_mapping", [])
    assert (
        discover_queries()["missing_gateway_mappings"](spark, str(tmp_path)).count()
        == 1
    )


def test_merge_writes_only_new_and_changed_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    initial_rows = [
        ("same", None),
        ("changed", 1),
        ("fewer", 1),
        ("fewer", 1),
        ("absent", 1),
    ]
    table.merge(spark.createDataFrame(initial_rows, KEY_VALUE_SCHEMA))
    table.merge(
        spark.createDataFrame(
            [("same", None), ("changed", 2), ("fewer", 1), ("new", 1)], KEY_VALUE_SCHEMA
        )
    )
    assert {row.k for row in spark.read.parquet(table.folder.current()).collect()} == {
        "changed",
        "fewer",
        "new",
    }
    assert table.read().count() == 5


def test_writes_are_idempotent_per_version(spark, tmp_path):
    keyed = KeyedTable(spark, str(tmp_path / "keyed"), ["k"])
    append_only = AppendOnlyTable(spark, str(tmp_path / "growing"))
    for value in (1, 2):
        keyed.upsert(spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA), version=7)
        appended_df = append_only.append(
            spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA), version=7
        )
    assert (
        rows(keyed.read())
        == rows(append_only.read())
        == rows(appended_df)
        == {("a", 1): 1}
    )


def test_rejects_oversized_rule_table(spark, tmp_path):
    folder = Tables(
        rules=Rules(date_windows={str(number): 1 for number in range(MAX_RULES + 1)})
    ).write(tmp_path)
    with pytest.raises(ValueError, match="one row per channel_type"):
        Rules.from_folder(spark, folder).date_window()
