"""Helpers for comparing Spark results with the reference SQL definitions run on DuckDB."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallymark import definitions
from tallymark.sources.schemas import TABLES
from tests.support.tables import day

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SampleDataset:
    """A data directory and its expected results from the SQL definitions. Each result is computed once."""

    def __init__(self, data_dir: str):
        self.path = data_dir
        self.db = duckdb.connect()
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            self.db.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def table(self, name: str) -> duckdb.DuckDBPyRelation:
        for step in definitions.resolve_dependencies(name):
            self.db.sql(
                f"CREATE TABLE IF NOT EXISTS {step} AS {definitions.render_statement(step)}"
            )
        return self.db.table(name)

    def records(self, name: str) -> list[dict]:
        table = self.table(name)
        return [dict(zip(table.columns, row)) for row in table.fetchall()]


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame, or the selected columns, as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def project_records(records: Iterable[dict], columns: Sequence[str]) -> Counter:
    """Project records onto ``columns``, returning the same multiset format as ``rows``."""
    return Counter(tuple(record[name] for name in columns) for record in records)


def assert_results_equal(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    types = [str(dtype).lower() for dtype in expected.types]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]

    actual_rows = rows(actual)
    expected_rows = Counter(expected.fetchall())
    extra, missing = (
        sorted(diff.elements(), key=_non_float_sort_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
            for v in expected_row
        )


def assert_table(actual: DataFrame, expected: str) -> None:
    """Assert that rows match a pipe-delimited table on the columns in its header, ignoring row order."""
    columns, *expected_rows = (
        tuple(cell.strip() for cell in row.split("|"))
        for row in expected.strip().splitlines()
    )
    assert sorted(
        tuple(map(_format_cell, row)) for row in actual.select(*columns).collect()
    ) == sorted(expected_rows)


def _format_cell(value) -> str:
    if isinstance(value, date):
        return str((value - day(0)).days)
    return (
        "-"
        if value is None
        else f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
