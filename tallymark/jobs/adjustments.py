"""Operational adjustments, which let finance change a line's open balance without a receipt.

Adjustments never modify the reconciliation itself. They are applied on top of its open lines, so an
adjustment superseded by a late-arriving receipt stops applying and is reported.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.money import TOTAL_TYPE, zero_if_null, total
from tallymark.functions.text import normalise_code, null_if_empty
from tallymark.jobs.publishing import write_each
from tallymark.matching.links import LINE_ID
from tallymark.operators.joins import splittable_join
from tallymark.operators.numbering import with_running_total
from tallymark.operators.rows import empty_dataframe, union_all
from tallymark.operators.staging import stage
from tallymark.sources import filesystem
from tallymark.sources.csv_files import MALFORMED, read_csv_leniently
from tallymark.sources.schemas import TABLES
from tallymark.sources.tables import read_table, table_path
from tallymark.sources.versions import VersionedFolder

TABLE = "operational_adjustments"
# ``amount`` is the signed balance delta, so the write-off of a positive line is negative.
SCHEMA = TABLES[TABLE]
CORRECTION = "CORRECTION"
SETTLING_TYPES = ("WRITE_OFF", "REVERSAL")
APPLIED = "APPLIED"


def read_adjustments(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    """Read adjustments from the table in ``data_dir`` and the CSV files in ``csv_dir``. Both sources are optional."""
    source_dfs = [
        empty_dataframe(spark, SCHEMA).withColumn(MALFORMED, F.lit(None).cast("string"))
    ]
    if filesystem.list_folder(spark, table_path(data_dir, TABLE)):
        source_dfs.append(read_table(spark, data_dir, TABLE))
    if csv_dir and filesystem.list_folder(spark, csv_dir):
        source_dfs.append(read_csv_leniently(spark, csv_dir, SCHEMA))
    return union_all(source_dfs)


def judge(adjustments: DataFrame, open_lines: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate adjustments and assign each a ``verdict``: APPLIED or the first rejection reason.

    Corrections apply first and can raise or lower a line's balance. Write-offs and reversals then settle the corrected
    balance in date and ID order. The first to take it past zero and all later ones are held for review, so a reversal
    entered twice closes its line only once.
    """
    validated = stage(
        _validate_adjustments(adjustments, open_lines, as_of), "adjustments"
    )
    is_valid_settlement = F.isnull("verdict") & (F.col("adjustment_type") != CORRECTION)
    corrections = (
        validated.where(F.isnull("verdict") & ~is_valid_settlement)
        .groupBy(LINE_ID)
        .agg(F.sum("amount").alias("change"))
    )
    settlements = splittable_join(
        validated.where(is_valid_settlement), corrections, [LINE_ID], "left"
    )
    settlements = stage(
        settlements.withColumn("worth", F.col("balance") + zero_if_null("change")),
        "settling",
    )

    offsets_balance = F.signum("amount") != F.signum("worth")
    order_by = ["effective_date", "adjustment_id"]
    running_totals = with_running_total(
        settlements.where(offsets_balance), [LINE_ID], order_by, "amount", "sum"
    )
    results = [
        validated.where(~is_valid_settlement),
        settlements.where(~offsets_balance).withColumn("verdict", F.lit("WRONG_SIGN")),
        running_totals.withColumn(
            "verdict", F.when(F.abs("sum") > F.abs("worth"), "EXCEEDS_BALANCE")
        ),
    ]
    return union_all(results).select(
        *SCHEMA.names, MALFORMED, F.coalesce("verdict", F.lit(APPLIED)).alias("verdict")
    )


def compute_adjusted_balances(open_lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each open line with its total applied adjustments and remaining balance."""
    applied = verdicts.where(F.col("verdict") == APPLIED).groupBy(LINE_ID)
    adjustment_totals = applied.agg(
        F.count("*").alias("adjustment_count"), total("amount").alias("adjusted_amount")
    )
    remaining = (F.col("line_total") + zero_if_null("adjusted_amount")).cast(TOTAL_TYPE)
    status = (
        F.when(F.isnull("adjustment_count"), "OPEN")
        .when(remaining == 0, "CLOSED")
        .otherwise("PARTLY_ADJUSTED")
    )
    return open_lines.join(adjustment_totals, LINE_ID, "left").select(
        LINE_ID,
        "payment_batch_id",
        "market_code",
        "match_status",
        "line_total",
        zero_if_null("adjustment_count").alias("adjustment_count"),
        zero_if_null("adjusted_amount").alias("adjusted_amount"),
        remaining.alias("open_balance"),
        status.alias("balance_status"),
    )


def publish(
    open_lines: DataFrame, adjustments: DataFrame, as_of: date, location: str
) -> DataFrame:
    """Publish the ``balances`` and ``refused`` tables, and return the balances."""
    verdicts = stage(judge(adjustments, open_lines, as_of), "judged")
    tables = {
        "balances": compute_adjusted_balances(open_lines, verdicts),
        "refused": verdicts.where(F.col("verdict") != APPLIED),
    }
    with VersionedFolder(open_lines.sparkSession, location).publish() as output_dir:
        return write_each(open_lines.sparkSession, tables, output_dir)["balances"]


def _validate_adjustments(
    adjustments: DataFrame, open_lines: DataFrame, as_of: date
) -> DataFrame:
    """Add the line's ``balance``, and a ``verdict`` for adjustments that fail regardless of which others apply."""
    normalised = {
        "adjustment_type": normalise_code("adjustment_type"),
        "approved_by": null_if_empty(F.trim("approved_by")),
    }
    deduplicated = adjustments.withColumns(normalised).distinct()
    version_counts = (
        deduplicated.where(F.isnull(MALFORMED))
        .groupBy("adjustment_id")
        .agg(F.count("*").alias("versions"))
    )
    balances = open_lines.select(LINE_ID, F.col("line_total").alias("balance"))
    joined = splittable_join(
        deduplicated,
        version_counts,
        ["adjustment_id"],
        "left",
        scatter_nulls_by=LINE_ID,
    )
    joined = splittable_join(
        joined, balances, [LINE_ID], "left", scatter_nulls_by="adjustment_id"
    )
    rejection_reason = (
        F.when(F.isnotnull(MALFORMED), "MALFORMED")
        .when(F.isnull("approved_by"), "NOT_APPROVED")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in SCHEMA.names))
            | (F.col("amount") == 0),
            "INCOMPLETE",
        )
        .when(
            ~F.col("adjustment_type").isin(CORRECTION, *SETTLING_TYPES), "UNKNOWN_TYPE"
        )
        .when(F.col("versions") > 1, "CONFLICTING_VERSIONS")
        .when(F.col("effective_date") > as_of, "NOT_YET_EFFECTIVE")
        .when(F.isnull("balance"), "NO_OPEN_BALANCE")
    )
    return joined.withColumn("verdict", rejection_reason)
