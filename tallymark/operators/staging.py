"""Materialise intermediate results as Parquet under the cluster's shared checkpoint folder.

A staged result is computed once and survives executor loss. Staging also truncates the lineage,
gives the optimiser accurate size statistics and allows column pruning.
"""

import math
import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.limits import MAX_FILES_PER_TASK, ROWS_PER_BUCKET
from tallymark.operators.rows import union_all
from tallymark.sources.filesystem import resolve_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Smaller buckets don't justify the overhead of a separate task.
_MIN_ROWS_PER_BUCKET = 20_000

# Writer options for line-level results, where output size matters more than compression time.
ZSTD_OPTIONS = {"compression": "zstd"}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def stage(frame: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialise ``frame`` and return a DataFrame that reads it back. ``options`` are passed to the writer."""
    return write_and_read(
        frame, new_scratch_path(frame.sparkSession, purpose), **options
    )


def stage_bucketed(
    frame: DataFrame, key: str, purpose: str, **options: str
) -> DataFrame:
    """Stage ``frame`` bucketed by ``key``, so that later joins and aggregations on that key avoid a shuffle.

    Spark reads bucketing metadata only from the catalog. The table entry is needed only until the DataFrame is resolved.
    """
    spark = frame.sparkSession
    settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    buckets = min(int(spark.conf.get(setting)) for setting in settings)
    return _write_buckets(
        frame.repartition(buckets, key), [key], buckets, purpose, **options
    )


def estimate_bucket_count(*tables: DataFrame) -> int:
    """Estimate a bucket count that uses the cluster's parallelism and lets a task sort one bucket in memory."""
    spark = tables[0].sparkSession
    row_count = union_all(
        table.select(F.lit(1).alias("row")) for table in tables
    ).count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_BUCKET
    )
    target_buckets = max(
        2, parallelism, math.ceil(row_count / ROWS_PER_BUCKET.of(tables[0]))
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def stage_cobucketed(
    key: Sequence[str], buckets: int, **frames: DataFrame
) -> list[DataFrame]:
    """Stage DataFrames co-bucketed by ``key``, so that they join without a shuffle. Each keyword is the ``purpose``.

    Each task writes directly to all buckets, since compressed columnar data is much smaller than shuffled rows.
    Above ``MAX_FILES_PER_TASK`` buckets, the rows are repartitioned first to avoid small files.
    """

    def write(purpose: str, frame: DataFrame) -> DataFrame:
        partitioned = (
            frame.repartition(buckets, *key)
            if buckets > MAX_FILES_PER_TASK.of(frame)
            else frame
        )
        return _write_buckets(partitioned, key, buckets, purpose, **ZSTD_OPTIONS)

    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, [partial(write, purpose, frame) for purpose, frame in frames.items()]
    )


def _write_buckets(
    frame: DataFrame, key: Sequence[str], buckets: int, purpose: str, **options: str
) -> DataFrame:
    spark = frame.sparkSession
    table_name = f"tallymark_staged_{uuid4().hex}"
    writer = frame.write.bucketBy(buckets, *key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, purpose), **options
    )
    try:
        return spark.table(table_name).toDF(*frame.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def ensure_deterministic_order(frame: DataFrame, purpose: str) -> DataFrame:
    """Stage ``frame`` if its plan contains a shuffle, since row order can then change when a task is retried."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return stage(frame, purpose) if re.search(r"\bExchange\b", plan) else frame


def stage_concurrently(**frames: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently. Each keyword is the ``purpose``."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, [partial(stage, frame, purpose) for purpose, frame in frames.items()]
    )


def write_and_read(frame: DataFrame, path: str, **options: str) -> DataFrame:
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is deleted when the application or current scratch scope ends."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{purpose}-{uuid4().hex}"


def get_application_folder(spark: SparkSession) -> str:
    """Return the scratch folder on shared storage that exists for the lifetime of the application."""
    return _create_application_folder(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, so that long-running streams don't accumulate files."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem, path = resolve_path(spark.sparkContext, folder)
        filesystem.delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action inside the block, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _create_application_folder(context: SparkContext, configured: str | None) -> str:
    """Create this application's scratch folder, which is deleted when the application exits."""
    folder = f"{configured or _get_fallback_root(context)}/tallymark-{uuid4().hex}"
    filesystem, path = resolve_path(context, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return path.toString()


def _get_fallback_root(context: SparkContext) -> str:
    if checkpoint_dir := context.getCheckpointDir():
        return checkpoint_dir
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
