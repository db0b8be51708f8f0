"""Match repeated references in occurrence order so that equal payments don't block each other."""

from pyspark.sql import DataFrame

from tallymark.matching import exact
from tallymark.matching.choice import select_mutual_best_matches
from tallymark.matching.date_window import join_within_window
from tallymark.matching.links import PAIR_COLUMNS, select_evidence_columns
from tallymark.operators.concurrency import run_concurrently
from tallymark.parsing.keys import (
    BATCH_KEY_SPEC,
    RECEIPT_KEY_SPEC,
    KeySpec,
    with_occurrence,
)
from tallymark.parsing.references import unpivot_valid_references
from tallymark.sources.rules import Rules


def match_by_occurrence(
    lines: DataFrame, receipts: DataFrame, rules: Rules
) -> DataFrame:
    """Return exact matches, pairing the nth line for a reference and amount only with the nth receipt line.

    ``receipts`` must include ``transaction_time``. The occurrence number makes every join key unique.
    """
    numbered_lines, numbered_receipts = run_concurrently(
        lines.sparkSession,
        [
            lambda: _with_occurrence_keys(lines, BATCH_KEY_SPEC),
            lambda: _with_occurrence_keys(receipts, RECEIPT_KEY_SPEC),
        ],
    )
    join_key = [*exact.MATCH_KEY, "occurrence"]
    candidates = join_within_window(
        numbered_lines,
        select_evidence_columns(numbered_receipts, *join_key),
        join_key,
        rules,
    )
    return select_mutual_best_matches(candidates, exact.COST_COLUMNS).select(
        *PAIR_COLUMNS, exact.rule_name(), "occurrence"
    )


def _with_occurrence_keys(records: DataFrame, key_spec: KeySpec) -> DataFrame:
    return exact.with_match_key(
        with_occurrence(unpivot_valid_references(records), key_spec), key_spec.amount
    )
