"""SparkSession setup tuned for the reconciliation jobs. The settings are not required for correctness."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that only take effect at application startup.
STARTUP_SETTINGS = {
    # A single reconciliation run exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied unless already set by the cluster, the command line or the caller.
DEFAULT_SETTINGS = {
    # Compressed file sizes underestimate table size, so rely mainly on AQE runtime statistics for broadcast joins.
    "spark.sql.autoBroadcastJoinThreshold": "4m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # IDs share long prefixes and sort slowly, so prefer shuffled hash joins when AQE finds the partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tallymark").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
