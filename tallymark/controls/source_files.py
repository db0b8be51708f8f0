"""Completeness, duplicate and volume checks for the daily export files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null
from tallymark.functions.text import normalise_code
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.sources.tables import Exports

HISTORY_DAYS = 7
# A file is SMALL if its distinct line count multiplied by this factor is below the trailing daily mean.
SMALL_FILE_FACTOR = 4

_SOURCE_ID_COLUMNS = {"raw_payment_batches": LINE_ID, "raw_receipts": RECEIPT_ID}
_FILE_KEY = ["source", "channel_type", "export_date"]


def build_file_inventory(
    exports: Exports, expected_channels: Iterable[str]
) -> DataFrame:
    """Return one row per source, expected channel and calendar day, with status MISSING, DUPLICATED, SMALL or OK."""
    delivered = stage(
        union_all(
            _summarise_delivered_files(exports, source) for source in _SOURCE_ID_COLUMNS
        ),
        "delivered-files",
    )
    date_range = delivered.agg(
        F.sequence(F.min("export_date"), F.max("export_date")).alias("days")
    )
    expected = (
        date_range.select(F.explode("days").alias("export_date"))
        .withColumn("source", _explode_literals(_SOURCE_ID_COLUMNS))
        .withColumn("channel_type", _explode_literals(expected_channels))
    )
    files = expected.join(delivered, _FILE_KEY, "left").fillna(0)

    prior_week_window = (
        Window.partitionBy("source", "channel_type")
        .orderBy("export_date")
        .rowsBetween(-HISTORY_DAYS, -1)
    )
    row_count = F.col("row_count")
    line_count = F.col("line_count")
    status = (
        F.when(row_count == 0, "MISSING")
        .when(row_count >= 2 * line_count, "DUPLICATED")
        .when(
            SMALL_FILE_FACTOR * HISTORY_DAYS * line_count < F.col("prior_week_lines"),
            "SMALL",
        )
        .otherwise("OK")
    )
    files_with_history = files.withColumn(
        "prior_week_lines", zero_if_null(F.sum(line_count).over(prior_week_window))
    )
    return files_with_history.withColumn("control_status", status)


def _summarise_delivered_files(exports: Exports, source: str) -> DataFrame:
    df = exports.table(source).withColumns(
        {"source": F.lit(source), "channel_type": normalise_code("channel_type")}
    )
    line_count = F.count_distinct(_SOURCE_ID_COLUMNS[source])
    return df.groupBy(_FILE_KEY).agg(
        F.count("*").alias("row_count"), line_count.alias("line_count")
    )


def _explode_literals(values: Iterable[str]) -> Column:
    return F.explode(F.lit(list(values)).cast("array<string>"))
