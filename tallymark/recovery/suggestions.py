"""Suggest receipts for open lines whose reference is mistyped or missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null
from tallymark.matching.date_window import join_within_window
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.matching.outcomes import has_status
from tallymark.operators.joins import splittable_join, spreading_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.staging import stage
from tallymark.parsing.patterns import INVOICE_DIGITS, RESERVATION_DIGITS
from tallymark.parsing.receipt_lines import is_accepted, is_chargeback
from tallymark.parsing.references import INVOICE, RESERVATION, unpivot_valid_references
from tallymark.sources.rules import Rules
from tallymark.vocabulary import Status

_PAYMENT_KEY = ("line_total", "market_code", "reference_kind")


def suggest_fuzzy_reference_matches(
    open_lines: DataFrame, unlinked_receipts: DataFrame, rules: Rules
) -> DataFrame:
    """Return pairs that match on market, amount and date window, and whose references differ by one typo.

    A typo is one substitution or adjacent transposition, so the references are equal after deleting
    two adjacent characters. Distinct references are joined on these deletion keys, each shared by
    at most 100 numbers, before being joined back to their lines and receipts.
    """
    lines = _unpivot_fixed_length_references(
        open_lines.where(has_status(Status.CHECK)), "line_reference"
    )
    receipts = _unpivot_fixed_length_references(
        _prepare_accepted_receipts(unlinked_receipts), "suggested_reference"
    )
    receipts = receipts.select(
        *_PAYMENT_KEY, "suggested_reference", RECEIPT_ID, "receipt_date"
    ).distinct()
    receipts = stage(receipts, "unlinked-references")
    line_refs = stage(
        _prefilter_similar_references(
            lines, "line_reference", receipts, "suggested_reference"
        ),
        "doubtful-references",
    )
    suggested_refs = _prefilter_similar_references(
        receipts, "suggested_reference", line_refs, "line_reference"
    )

    line_chars = F.col("line_reference_hidden")
    suggested_chars = F.col("suggested_reference_hidden")
    # Detect a substitution at the first deleted character, or at the second if it ends the reference.
    is_last = F.col("position") == F.length("line_reference") - 1
    is_substitution = (line_chars.substr(2, 1) == suggested_chars.substr(2, 1)) | (
        is_last & (line_chars.substr(1, 1) == suggested_chars.substr(1, 1))
    )
    join_key = ["stencil", "position", *_PAYMENT_KEY]
    candidates = splittable_join(
        _build_deletion_keys(line_refs, "line_reference"),
        _build_deletion_keys(suggested_refs, "suggested_reference"),
        join_key,
    )
    typo_pairs = candidates.where(
        (line_chars != suggested_chars)
        & (is_substitution | (line_chars == F.reverse(suggested_chars)))
    )

    corrected = stage(
        splittable_join(lines, typo_pairs, ["line_reference", *_PAYMENT_KEY]),
        "corrected-references",
    )
    return join_within_window(
        corrected,
        receipts,
        ["suggested_reference", *_PAYMENT_KEY],
        rules,
        spreading_join,
    ).select(
        LINE_ID,
        RECEIPT_ID,
        F.when(F.col("reference_kind") == INVOICE, "INVOICE")
        .otherwise("RESERVATION")
        .alias("reference_kind"),
        "suggested_reference",
        "line_reference",
        "market_code",
        "line_total",
    )


def suggest_for_unreferenced_lines(
    open_lines: DataFrame, unlinked_receipts: DataFrame, rules: Rules
) -> DataFrame:
    """Return each unreferenced line with its candidate count and closest-dated unlinked receipt line of equal amount.

    Receipts are pre-aggregated by amount and day, so common amounts cost no more per line than rare ones.
    """
    join_key = ("line_total", "market_code", "channel_type")
    lines = open_lines.where(has_status(Status.MISSING_REFERENCE))
    payments = _prepare_accepted_receipts(unlinked_receipts.where(~is_chargeback()))
    daily_receipts = payments.groupBy(*join_key, "receipt_date").agg(
        F.count_distinct(RECEIPT_ID).alias("receipt_lines"),
        F.min(RECEIPT_ID).alias("suggested_receipt_line_id"),
    )
    candidates_by_line = join_within_window(
        lines, daily_receipts, join_key, rules
    ).groupBy(LINE_ID)
    closest = F.min(F.struct("day_gap", "suggested_receipt_line_id"))
    best_candidates = candidates_by_line.agg(
        F.sum("receipt_lines").alias("candidate_count"), closest.alias("closest")
    )
    return lines.join(best_candidates, LINE_ID, "left").select(
        LINE_ID,
        "payment_batch_id",
        "market_code",
        "line_total",
        zero_if_null("candidate_count").alias("candidate_count"),
        "closest.suggested_receipt_line_id",
        "closest.day_gap",
    )


def _prepare_accepted_receipts(receipts: DataFrame) -> DataFrame:
    column_mapping = {"transaction_date": "receipt_date", "gross_amount": "line_total"}
    return receipts.where(is_accepted()).withColumnsRenamed(column_mapping)


def _unpivot_fixed_length_references(records: DataFrame, output_col: str) -> DataFrame:
    """Unpivot invoice and reservation references of the length used on batch lines; no others can be one typo away."""
    kind = F.col("reference_kind")
    expected_length = F.when(kind == INVOICE, INVOICE_DIGITS).when(
        kind == RESERVATION, RESERVATION_DIGITS
    )
    return (
        unpivot_valid_references(records)
        .where(F.length("reference") == expected_length)
        .withColumnRenamed("reference", output_col)
    )


def _prefilter_similar_references(
    records: DataFrame,
    reference_col: str,
    other_records: DataFrame,
    other_reference_col: str,
) -> DataFrame:
    """Return distinct references within one typo of a reference in ``other_records``, allowing false positives."""
    key_filter = KeyFilter.of(
        _build_coarse_blocking_keys(other_records, other_reference_col),
        ["outline", "third", *_PAYMENT_KEY],
    )
    return (
        key_filter.possible(_build_coarse_blocking_keys(records, reference_col))
        .select(*_PAYMENT_KEY, reference_col)
        .distinct()
    )


def _build_coarse_blocking_keys(records: DataFrame, reference_col: str) -> DataFrame:
    """Build keys by deleting each third of a reference. The thirds overlap by a character, so any typo falls within one."""
    step = F.ceil((F.length(reference_col) - 1) / 3).cast("int")
    blocking_keys = (
        F.overlay(reference_col, F.lit(""), segment * step + 1, step + 1)
        for segment in range(3)
    )
    return records.select(
        *_PAYMENT_KEY,
        reference_col,
        F.posexplode(F.array(*blocking_keys)).alias("third", "outline"),
    )


def _build_deletion_keys(references: DataFrame, reference_col: str) -> DataFrame:
    positions = F.explode(F.sequence(F.lit(1), F.length(reference_col) - 1))
    exploded = references.withColumn("position", positions)
    return exploded.withColumns(
        {
            "stencil": F.overlay(reference_col, F.lit(""), "position", 2),
            f"{reference_col}_hidden": F.substring(reference_col, F.col("position"), 2),
        }
    )
