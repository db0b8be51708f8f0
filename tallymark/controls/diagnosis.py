"""Root cause analysis for lines that have a valid reference but no matching receipt."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import zero_if_null
from tallymark.matching import exact
from tallymark.matching.date_window import with_receipt_days
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.matching.outcomes import has_status
from tallymark.operators.joins import semi_join, anti_join, splittable_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.parsing.gateway import get_mapped_reservations
from tallymark.parsing.receipt_lines import is_online
from tallymark.parsing.references import (
    REFERENCE_COLUMNS,
    REFERENCE_KEY,
    unpivot_valid_references,
)
from tallymark.sources.rules import Rules
from tallymark.vocabulary import Status

# In priority order: each line is assigned the first cause that applies.
CAUSES = (
    "INCOMPLETE_LINE",
    "RECEIPT_CONTESTED",
    "DATE_OR_CHANNEL",
    "AMOUNT_DIFFERENCE",
    "MISSING_MAPPING",
    "NO_RECEIPT",
)

_COMBINATION_KEY = ("combination", "market_code")


def diagnose_open_lines(
    open_lines: DataFrame, receipts: DataFrame, mapping: DataFrame, rules: Rules
) -> DataFrame:
    """Return each line in evidence review with its count of related receipt lines and most likely ``cause``.

    All checks use receipts aggregated by reference. Lines are never joined to individual related
    receipts, because a placeholder reference can cause unbounded fan-out.
    """
    lines = open_lines.where(has_status(Status.CHECK))
    related_receipts = _filter_related_receipts(receipts, lines)
    findings = [
        _compute_related_count_terms(lines, related_receipts),
        _flag_line_ids(
            _find_lines_with_exact_candidate(lines, related_receipts, rules),
            "has_candidate",
        ),
        _flag_line_ids(
            _find_lines_with_equal_amount(lines, related_receipts), "has_equal_amount"
        ),
        _flag_line_ids(_find_unmapped_lines(lines, mapping), "lacks_mapping"),
    ]
    findings_by_line = (
        union_all(findings)
        .groupBy(LINE_ID)
        .agg(
            F.sum("term").alias("related"),
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("has_candidate", "has_equal_amount", "lacks_mapping")
            ),
        )
    )

    is_incomplete = (
        F.isnull("market_code") | F.isnull("transaction_date") | F.isnull("line_total")
    )
    conditions = (
        is_incomplete | rules.date_window().isNull(),
        F.col("has_candidate"),
        F.col("has_equal_amount"),
        F.col("related") > 0,
        F.col("lacks_mapping"),
        F.lit(True),
    )
    cause = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in zip(CAUSES, conditions, strict=True)
        )
    )
    return lines.join(findings_by_line, LINE_ID, "left").select(
        LINE_ID,
        "payment_batch_id",
        "market_code",
        "channel_type",
        "line_total",
        zero_if_null("related").alias("related_receipt_lines"),
        cause.alias("cause"),
    )


def _filter_related_receipts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    line_refs = unpivot_valid_references(lines)
    related = semi_join(
        KeyFilter.of(line_refs, REFERENCE_KEY).possible(
            unpivot_valid_references(receipts)
        ),
        line_refs,
        REFERENCE_KEY,
    )
    return stage(related.select(*receipts.columns).distinct(), "related-receipts")


def _compute_related_count_terms(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms that sum to each line's count of related receipt lines.

    Receipt counts are added for each single reference, subtracted for each pair of references,
    and added back for all three.
    """
    receipt_counts = (
        _explode_reference_combinations(receipts)
        .groupBy(*_COMBINATION_KEY)
        .agg(F.count_distinct(RECEIPT_ID).alias("sharing"))
    )
    joined = splittable_join(
        _explode_reference_combinations(lines), receipt_counts, _COMBINATION_KEY
    )
    return joined.select(LINE_ID, (F.col("sign") * F.col("sharing")).alias("term"))


def _explode_reference_combinations(df: DataFrame) -> DataFrame:
    """Emit one row per non-empty subset of a record's references, as an array with empty strings for omitted ones."""
    subsets = [
        subset for size in (1, 2, 3) for subset in combinations(REFERENCE_COLUMNS, size)
    ]
    subset_structs = [
        F.struct(
            F.array(
                *(
                    F.col(name) if name in subset else F.lit("")
                    for name in REFERENCE_COLUMNS
                )
            ).alias("combination"),
            F.lit(1 if len(subset) % 2 else -1).alias("sign"),
        )
        for subset in subsets
    ]
    exploded = df.select("*", F.inline(F.array(*subset_structs)))
    return exploded.where(F.array_compact("combination") == F.col("combination"))


def _find_lines_with_exact_candidate(
    lines: DataFrame, receipts: DataFrame, rules: Rules
) -> DataFrame:
    return with_receipt_days(
        exact.keyed_lines(lines), exact.keyed_receipts(receipts), exact.MATCH_KEY, rules
    )


def _find_lines_with_equal_amount(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    receipt_amounts = unpivot_valid_references(receipts).withColumnRenamed(
        "gross_amount", "line_total"
    )
    return semi_join(
        unpivot_valid_references(lines), receipt_amounts, [*REFERENCE_KEY, "line_total"]
    )


def _find_unmapped_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    online_lines = lines.where(is_online() & F.isnotnull("reservation_ref"))
    join_keys = ["reservation_ref", "market_code"]
    return anti_join(
        online_lines,
        KeyFilter.of(online_lines, join_keys).possible(
            get_mapped_reservations(mapping)
        ),
        join_keys,
    )


def _flag_line_ids(lines: DataFrame, flag_column: str) -> DataFrame:
    return lines.select(LINE_ID, F.lit(True).alias(flag_column))
