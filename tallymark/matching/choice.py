"""One-to-one match selection: keep a pair only if both sides rank it first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.matching.date_window import join_within_window
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.limits import MAX_PAIRS_PER_KEY
from tallymark.operators.numbering import with_row_number
from tallymark.operators.rows import first_per_group, ordered_window
from tallymark.operators.staging import stage
from tallymark.parsing.references import REFERENCE_KEY, unpivot_valid_references
from tallymark.sources.rules import Rules

RANK_COLUMNS = ("payment_batch_rank", "receipt_rank")


def find_hot_references(lines: DataFrame, receipts: DataFrame) -> HotKeys:
    """Find references shared by too many lines and receipts to materialize all their pairs."""
    return HotKeys.with_more_pairs(
        unpivot_valid_references(lines),
        unpivot_valid_references(receipts),
        REFERENCE_KEY,
        MAX_PAIRS_PER_KEY.of(lines),
    )


def find_hot_references_prefiltered(lines: DataFrame, receipts: DataFrame) -> HotKeys:
    """Find hot references when few receipts refer to ``lines``, filtering out the rest before the shuffle."""
    line_references = unpivot_valid_references(lines)
    receipt_references = KeyFilter.of(line_references, REFERENCE_KEY).possible(
        unpivot_valid_references(receipts)
    )
    return HotKeys.with_more_pairs(
        line_references, receipt_references, REFERENCE_KEY, MAX_PAIRS_PER_KEY.of(lines)
    )


def shortlist_candidates(
    lines: DataFrame, receipts: DataFrame, keys: Sequence[str], rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the line and receipt candidates for rows whose cost, given equal ``keys``, depends only on the day gap.

    Only the smallest id per key and day can rank first, so each row is joined to just those rows
    of the other side. Lines are also grouped by channel, because date windows differ by channel.
    """
    top_receipts = first_per_group(receipts, [*keys, "receipt_date"], [RECEIPT_ID])
    top_lines = first_per_group(
        lines, [*keys, "transaction_date", "channel_type"], [LINE_ID]
    )
    return (
        join_within_window(lines, top_receipts, keys, rules),
        join_within_window(top_lines, receipts, keys, rules),
    )


def select_mutual_best_matches(
    line_candidates: DataFrame,
    cost: Sequence[Column | str],
    receipt_candidates: DataFrame | None = None,
) -> DataFrame:
    """Keep the candidates with the lowest cost for both their line and their receipt line; ties go to the smaller id.

    ``line_candidates`` must contain every line's best candidate and a bounded number of rows per line.
    ``receipt_candidates`` are extra pairs that only matter as a receipt line's best candidate. They skip
    the per-line ranking, because any number of receipts may rank the same line first.
    """
    line_window = ordered_window([LINE_ID], [*cost, RECEIPT_ID])
    ranked = line_candidates.withColumn(
        "_chosen_by_line", F.row_number().over(line_window) == 1
    )
    if receipt_candidates is not None:
        ranked = ranked.unionByName(
            receipt_candidates.withColumn("_chosen_by_line", F.lit(False))
        )
    best_per_receipt = first_per_group(
        ranked, [RECEIPT_ID], [*cost, LINE_ID, F.desc("_chosen_by_line")]
    )
    return best_per_receipt.where("_chosen_by_line").drop("_chosen_by_line")


def with_ranks(candidates: DataFrame, cost: Sequence[Column | str]) -> DataFrame:
    """Add ``RANK_COLUMNS``: each candidate's rank for its line and for its receipt line."""
    for name, partition_key, tie_breaker in zip(
        RANK_COLUMNS, (LINE_ID, RECEIPT_ID), (RECEIPT_ID, LINE_ID)
    ):
        candidates = with_row_number(
            stage(candidates, "candidates"), [partition_key], [*cost, tie_breaker], name
        )
    return candidates
