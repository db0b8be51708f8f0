"""Composite reference-and-amount keys, and occurrence counters that distinguish repeated payments.

The parsed lines are read several times here, so they should be staged or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.ordering import nulls_last
from tallymark.operators.joins import null_safe_join
from tallymark.operators.numbering import with_row_number
from tallymark.parsing.references import (
    REFERENCE_COLUMNS,
    REFERENCE_KEY,
    unpivot_references,
)

_KIND_NAMES = ("invoice", "reservation", "acquirer")


@dataclass(frozen=True)
class KeySpec:
    """Column configuration for building the keys of batch lines or receipt lines."""

    amount: str
    row_key: Sequence[str]
    order: Sequence[str]
    preferred_references: Sequence[str]


BATCH_KEY_SPEC = KeySpec(
    amount="line_total",
    row_key=("payment_batch_line_id",),
    order=("transaction_date", "payment_batch_line_id"),
    preferred_references=REFERENCE_COLUMNS,
)
RECEIPT_KEY_SPEC = KeySpec(
    amount="gross_amount",
    row_key=("receipt_line_id", "reservation_ref"),
    order=(
        "transaction_date",
        "transaction_time",
        "receipt_line_id",
        "reservation_ref",
    ),
    preferred_references=(*REFERENCE_COLUMNS, "chargeback_target_ref"),
)


def with_occurrence(references: DataFrame, spec: KeySpec) -> DataFrame:
    """Number unpivoted references chronologically within each market, reference and amount."""
    return with_row_number(
        references, [*REFERENCE_KEY, spec.amount], nulls_last(*spec.order), "occurrence"
    )


def with_batch_line_keys(parsed_lines: DataFrame) -> DataFrame:
    return _with_keys(parsed_lines, BATCH_KEY_SPEC)


def with_receipt_line_keys(parsed_receipts: DataFrame) -> DataFrame:
    return _with_keys(parsed_receipts, RECEIPT_KEY_SPEC).withColumn(
        "occurrence_gateway", F.col("occurrence_reservation")
    )


def _with_keys(parsed: DataFrame, spec: KeySpec) -> DataFrame:
    """Add the primary reference, composite keys and occurrence counters.

    All three counters come from one sort of narrow rows; long text columns are shuffled only for the final join.
    """
    counters = [
        F.max(F.when(F.col("reference_kind") == kind, F.col("occurrence"))).alias(
            f"occurrence_{name}"
        )
        for kind, name in enumerate(_KIND_NAMES)
    ]
    occurrences = (
        with_occurrence(unpivot_references(parsed), spec)
        .groupBy(*spec.row_key)
        .agg(*counters)
    )

    amount = F.col(spec.amount).cast("string")
    keys = {
        f"key_{name}": F.concat(column, F.lit("|"), amount)
        for name, column in zip(_KIND_NAMES, REFERENCE_COLUMNS)
    }
    keyed = parsed.withColumns(
        {"primary_reference": F.coalesce(*spec.preferred_references), **keys}
    )
    return null_safe_join(keyed, occurrences, spec.row_key)
