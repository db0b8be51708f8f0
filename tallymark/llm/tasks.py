"""Helpers for running vectorised Python functions on text with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.llm.arrays import byte_lengths, slice_by_size
from tallymark.operators.shipping import distribute_package

# Task functions use tens of bytes of memory per byte of text, so slices are capped at this size (or one longer text).
SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that empty texts also count towards the slice limit.
ROW_BYTES = 64

_ROWS_PER_BATCH = 1_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of two slices, unless the session already sets a limit.

    Each batch is held off-heap three times: in its Arrow vectors, in the send buffer, and in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2 * SLICE_BYTES))


def to_spark_and_arrow_schemas(
    schema: str | StructType,
) -> tuple[StructType, pa.Schema]:
    """Return ``schema`` as both a Spark ``StructType`` and an Arrow schema."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(_estimate_row_sizes(batch[column]), max_bytes):
            yield batch[chunk]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of columns matching ``schema``."""
    distribute_package(df.sparkSession)
    spark_schema, arrow_schema = to_spark_and_arrow_schemas(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples, buffering its output into Arrow batches of bounded size."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        buffer, buffered_bytes = [], 0
        for record in func(
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        ):
            buffer.append(record)
            buffered_bytes += ROW_BYTES + sum(
                len(value) for value in record if isinstance(value, str | bytes)
            )
            if buffered_bytes >= SLICE_BYTES:
                yield dict(zip(column_names, zip(*buffer)))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield dict(zip(column_names, zip(*buffer)))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. It must return a dict of columns matching ``schema``.

    Each group is loaded into memory in full, so the caller must keep groups small.
    """
    distribute_package(df.sparkSession)
    spark_schema, arrow_schema = to_spark_and_arrow_schemas(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, spark_schema)


def with_computed_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to slices of ``source``."""
    distribute_package(df.sparkSession)
    spark_schema, arrow_schema = to_spark_and_arrow_schemas(schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_size(_estimate_row_sizes(values), SLICE_BYTES):
                yield pa.RecordBatch.from_pydict(
                    func(values[chunk]), arrow_schema
                ).to_struct_array()

    result = compute_columns(source)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def _estimate_row_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        list_lengths = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        )
        return list_lengths * values.type.value_type.byte_width + ROW_BYTES
    return byte_lengths(values) + ROW_BYTES
