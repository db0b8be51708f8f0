"""Helpers for inspecting query plan exchanges, shuffle metrics and temporary files left on disk."""

import re
import time
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.staging import get_application_folder
from tallymark.sources.filesystem import list_folder


def count_exchanges(df: DataFrame, column: str, node_type: str = "Exchange") -> int:
    """Count the planned exchanges of ``node_type`` (shuffles by default) whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) {node_type}\nInput \[\d+\]: .*\b{column}#", plan))


def was_shuffled_by(executed_df: DataFrame, column: str) -> bool:
    """Return whether ``column`` was a shuffle key. Spark omits empty shuffles from the final plan."""
    plan = (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return bool(re.search(rf"Exchange hashpartitioning\(.*\b{column}#", plan))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def list_shuffle_files(spark: SparkSession) -> set[str]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def find_leaked_shuffle_files(
    spark: SparkSession, baseline_files: set[str]
) -> set[str]:
    """Wait briefly for Spark to delete released shuffle files, then return any not in ``baseline_files``."""
    time.sleep(2)
    return list_shuffle_files(spark) - baseline_files


def staged(spark: SparkSession) -> set[str]:
    return set(list_folder(spark, get_application_folder(spark)))
