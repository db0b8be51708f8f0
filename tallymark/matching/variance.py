"""Match over- and underpayments: same market, reference and sign within the date window, but a different amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import AMOUNT_TYPE
from tallymark.matching.choice import select_mutual_best_matches
from tallymark.matching.date_window import join_within_window, with_receipt_days
from tallymark.matching.links import LINE_ID, RECEIPT_ID, select_evidence_columns
from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.joins import spreading_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.neighbours import join_neighbours
from tallymark.operators.rows import first_per_group
from tallymark.operators.staging import stage
from tallymark.parsing.receipt_lines import is_online, is_rejected
from tallymark.parsing.references import (
    INVOICE,
    REFERENCE_KEY,
    unpivot_valid_references,
)
from tallymark.sources.rules import Rules
from tallymark.vocabulary import MatchRule

_JOIN_KEY = (*REFERENCE_KEY, "sign")
_RECEIPT_DAY_KEY = (*_JOIN_KEY, "receipt_date")


def ranking_columns() -> list[Column]:
    return [F.abs(F.col("receipt_amount") - F.col("line_total")), F.col("day_gap")]


def candidates(
    open_lines: DataFrame, receipts: DataFrame, rules: Rules, hot_keys: HotKeys
) -> DataFrame:
    """Return the distinct pairs of open lines and receipt lines that could be over- or underpayments.

    Lines with a hot key are first joined to the distinct receipt dates and differing amounts, so the
    final join produces only valid pairs. That join is salted to distribute the pairs across tasks.
    """
    lines = _prepare_lines(open_lines, rules)
    receipts = _prepare_receipts(receipts)
    pairs = _join_candidate_pairs(
        hot_keys.ordinary(lines), hot_keys.ordinary(receipts), rules
    )
    if hot_keys:
        lines = hot_keys.hot(lines)
        receipts = hot_keys.hot(receipts)
        amount_key = [*_RECEIPT_DAY_KEY, "receipt_amount"]
        line_days = with_receipt_days(lines, receipts, _JOIN_KEY, rules)
        line_days = spreading_join(
            line_days, receipts.select(*amount_key).distinct(), _RECEIPT_DAY_KEY
        ).where(_amounts_differ())
        pairs = pairs.unionByName(
            spreading_join(stage(line_days, "priced-visits"), receipts, amount_key)
        )
    return _with_variance(pairs.drop("reference", "reference_kind", "sign").distinct())


def matches(
    open_lines: DataFrame, receipts: DataFrame, rules: Rules, hot_keys: HotKeys
) -> DataFrame:
    """Return the mutual best matches, ranked by absolute variance, then day gap, then id.

    For a hot key, only the top-ranked record at the next lower or next higher amount of each day
    can be a best match, so no other pairs are generated.
    """
    lines = _prepare_lines(open_lines, rules)
    receipts = _prepare_receipts(receipts)
    receipts = KeyFilter.of(lines, _JOIN_KEY).possible(receipts)
    pairs = _join_candidate_pairs(
        hot_keys.ordinary(lines), hot_keys.ordinary(receipts), rules
    )
    competing_pairs = None
    if hot_keys:
        receipts = stage(hot_keys.hot(receipts), "crowded-receipts")
        line_days = stage(
            with_receipt_days(hot_keys.hot(lines), receipts, _JOIN_KEY, rules),
            "crowded-lines",
        )
        top_receipts = first_per_group(
            receipts, [*_RECEIPT_DAY_KEY, "receipt_amount"], [RECEIPT_ID]
        )
        top_line_days = first_per_group(
            line_days, [*_RECEIPT_DAY_KEY, "line_total"], ["day_gap", LINE_ID]
        )
        nearest_pairs = join_neighbours(
            line_days, top_receipts, _RECEIPT_DAY_KEY, "line_total", "receipt_amount"
        )
        pairs = pairs.unionByName(nearest_pairs)
        competing_pairs = join_neighbours(
            receipts, top_line_days, _RECEIPT_DAY_KEY, "receipt_amount", "line_total"
        )
    return _with_variance(
        select_mutual_best_matches(pairs, ranking_columns(), competing_pairs)
    )


def _prepare_lines(open_lines: DataFrame, rules: Rules) -> DataFrame:
    """Add the join key, excluding reservation cancellation fees and the invoice references of online lines."""
    is_fee = F.isnotnull("reservation_ref") & F.col("line_total").eqNullSafe(
        rules.cancellation_fee()
    )
    keyed = unpivot_valid_references(open_lines.where(~is_fee)).where(
        ~(is_online() & (F.col("reference_kind") == INVOICE))
    )
    return keyed.withColumn("sign", F.signum("line_total").cast("int")).where(
        F.isnotnull("sign")
    )


def _prepare_receipts(receipts: DataFrame) -> DataFrame:
    valid_receipts = receipts.where(~is_rejected()).dropna(
        subset=["gross_amount", "transaction_date"]
    )
    return select_evidence_columns(
        unpivot_valid_references(valid_receipts).withColumn(
            "sign", F.signum("gross_amount").cast("int")
        ),
        *_JOIN_KEY
    )


def _join_candidate_pairs(
    lines: DataFrame, receipts: DataFrame, rules: Rules
) -> DataFrame:
    return join_within_window(lines, receipts, _JOIN_KEY, rules).where(
        _amounts_differ()
    )


def _amounts_differ() -> Column:
    return F.col("line_total") != F.col("receipt_amount")


def _with_variance(pairs: DataFrame) -> DataFrame:
    variance = (F.col("receipt_amount") - F.col("line_total")).cast(AMOUNT_TYPE)
    return pairs.withColumns(
        {"match_rule": F.lit(MatchRule.AMOUNT_VARIANCE), "variance_amount": variance}
    )
