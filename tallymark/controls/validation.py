"""Acceptance checks for a build. Every check runs and returns one row, with ``passed`` set to false on failure."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.rows import union_all
from tallymark.sources.tables import Exports
from tallymark.vocabulary import BatchOutcome, Channel, ExceptionType, ReceiptOutcome


@dataclass(frozen=True)
class Range:
    """Inclusive bounds for an expected count."""

    lowest: int
    highest: int | None = None

    def contains(self, observed: Column) -> Column:
        return (
            observed >= self.lowest
            if self.highest is None
            else observed.between(self.lowest, self.highest)
        )


SOME, NONE = Range(1), Range(0, 0)

# Expected volumes for the small demo dataset. Production callers pass their own.
DEMO_VOLUMES = {
    "batch_count": Range(6, 10),
    "receipt_count": Range(8, 12),
    "batch_rows": Range(80, 150),
    "receipt_rows": Range(80, 160),
}

NON_EMPTY_REPORTS = (
    "reconciliation_by_payment_batch",
    "payment_batch_receipt_summary",
    "reconciliation_by_receipt",
    "receipt_payment_batch_summary",
    "receipt_exception_classification",
    "bi_reconciliation_daily_kpis",
    "bi_aging_exposure",
    "bi_exception_backlog",
    "bi_channel_health",
)

# Columns that consumers of the two summaries require, and line-level columns the summaries must not expose.
_BATCH_REQUIRED_COLUMNS = {
    "payment_batch_id",
    "payment_batch_total",
    "linked_receipt_count",
    "linked_receipts",
    "open_line_total",
    "reconciliation_outcome",
}
_BATCH_FORBIDDEN_COLUMNS = {
    "amount_variance_line_count",
    "cancellation_fee_line_count",
    "review_reason",
}
_RECEIPT_REQUIRED_COLUMNS = {
    "receipt_ref",
    "receipt_total",
    "chargeback_line_count",
    "rejected_line_count",
    "linked_payment_batches",
    "reconciliation_outcome",
}
_RECEIPT_FORBIDDEN_COLUMNS = {"cancellation_fee_receipt_line_count", "review_reason"}


def check_reports(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Check that reports are non-empty, have the expected columns and exception outcomes, and no composite targets."""
    extra_checks = {
        "reconciliation_by_payment_batch": [
            _check_columns(
                "batch_columns",
                layers["reconciliation_by_payment_batch"],
                _BATCH_REQUIRED_COLUMNS,
                _BATCH_FORBIDDEN_COLUMNS,
            )
        ],
        "reconciliation_by_receipt": [
            _check_columns(
                "receipt_columns",
                layers["reconciliation_by_receipt"],
                _RECEIPT_REQUIRED_COLUMNS,
                _RECEIPT_FORBIDDEN_COLUMNS,
            ),
            _check_value_present(
                "chargeback_outcome",
                "reconciliation_outcome",
                ReceiptOutcome.CHARGEBACK,
            ),
            _check_value_present(
                "rejected_outcome", "reconciliation_outcome", ReceiptOutcome.REJECTED
            ),
        ],
        "receipt_payment_batch_summary": [
            _check_count(
                "composite_targets",
                F.count_if(F.col("payment_batch_id").contains(",")),
                NONE,
            )
        ],
    }
    return union_all(
        _run_checks(
            layers[name],
            _check_count(name, F.count("*"), SOME),
            *extra_checks.get(name, ()),
        )
        for name in NON_EMPTY_REPORTS
    )


def check_coverage(
    exports: Exports,
    layers: Mapping[str, DataFrame],
    volumes: Mapping[str, Range] = DEMO_VOLUMES,
) -> DataFrame:
    """Check source volumes and channels, and that each main outcome appears in the reconciliation."""
    batch_row_counts = exports.payment_batches.groupBy("payment_batch_id").count()
    channel_counts = (
        exports.receipts.select("receipt_ref", "channel_type")
        .distinct()
        .groupBy("receipt_ref")
        .count()
    )
    batch_outcomes = (BatchOutcome.CHECK, BatchOutcome.MATCHED, BatchOutcome.REJECTED)
    receipt_outcomes = (
        ReceiptOutcome.LINKED,
        ReceiptOutcome.CHARGEBACK,
        ReceiptOutcome.REJECTED,
    )
    results = [
        _run_checks(
            batch_row_counts,
            _check_count("batch_count", F.count("*"), volumes["batch_count"]),
            _check_count("batch_rows", F.sum("count"), volumes["batch_rows"]),
        ),
        _run_checks(
            channel_counts,
            _check_count("receipt_count", F.count("*"), volumes["receipt_count"]),
            _check_count(
                "mixed_channel_receipts", F.count_if(F.col("count") > 1), NONE
            ),
        ),
        _run_checks(
            exports.receipts,
            _check_count("receipt_rows", F.count("*"), volumes["receipt_rows"]),
            *_check_values_present(
                "channel", "channel_type", Channel.ONLINE, Channel.CARD_PRESENT
            ),
        ),
        _run_checks(
            exports.gateway_mapping, _check_count("mapping_rows", F.count("*"), SOME)
        ),
        _run_checks(
            layers["reconciliation_by_payment_batch"],
            *_check_values_present("batch", "reconciliation_outcome", *batch_outcomes),
            _check_count(
                "multi_receipt_batches",
                F.count_if(F.col("linked_receipt_count") > 1),
                SOME,
            ),
        ),
        _run_checks(
            layers["reconciliation_by_receipt"],
            *_check_values_present(
                "receipt", "reconciliation_outcome", *receipt_outcomes
            ),
        ),
        _run_checks(
            layers["receipt_exception_classification"],
            *_check_values_present(
                "exception",
                "receipt_exception_type",
                ExceptionType.CHARGEBACK,
                ExceptionType.REJECTED_CARD,
            ),
        ),
    ]
    return union_all(results)


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    """Run all checks on a DataFrame in a single aggregation."""
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def _check_count(name: str, count: Column, expected: Range) -> Column:
    observed = F.coalesce(count, F.lit(0)).cast("bigint")
    passed = expected.contains(observed)
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        passed.alias("passed"),
    )


def _check_value_present(name: str, column: str, value: str) -> Column:
    return _check_count(name, F.count_if(F.col(column) == value), SOME)


def _check_values_present(prefix: str, column: str, *values: str) -> list[Column]:
    return [
        _check_value_present(f"{prefix}_{value}", column, value) for value in values
    ]


def _check_columns(
    name: str, report: DataFrame, required: set[str], forbidden: set[str]
) -> Column:
    actual = set(report.columns)
    return _check_count(
        name, F.lit(len(required - actual) + len(forbidden & actual)), NONE
    )
