"""Exact matching: the same market, reference and amount, within the date window of the line's channel.

The four rules run as one join. A record takes part once per reference, and the priority of the rule
that compares this reference is part of the join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.text import translate
from tallymark.matching.choice import (
    find_hot_references,
    select_mutual_best_matches,
    shortlist_candidates,
)
from tallymark.matching.date_window import join_within_window, with_receipt_days
from tallymark.matching.links import (
    EVIDENCE_COLUMNS,
    LINE_ID,
    LINK_COLUMNS,
    RECEIPT_ID,
    select_evidence_columns,
    evidence,
)
from tallymark.matching.records import PRICE_KEY, Records
from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.joins import splittable_join, spreading_join
from tallymark.operators.limits import MAX_PAIRS_PER_KEY, MAX_ROWS_PER_GROUP
from tallymark.operators.rows import first_per_group, ordered_window
from tallymark.parsing.receipt_lines import is_online
from tallymark.parsing.references import (
    ACQUIRER,
    INVOICE,
    REFERENCE_KEY,
    RESERVATION,
    unpivot_valid_references,
    unpivot_references,
)
from tallymark.sources.rules import Rules
from tallymark.vocabulary import MatchRule

MATCH_KEY = (*REFERENCE_KEY, "match_priority", "amount")
COST_COLUMNS = ("match_priority", "day_gap")

# A price key with less than this fraction of the rows per core doesn't cause a straggler in the matching stage.
_SHARE_OF_CORE = 0.25


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line and applicable rule, with that rule's ``MATCH_KEY``."""
    return with_match_key(unpivot_valid_references(lines), "line_total")


def keyed_receipts(receipts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one evidence row per receipt line and applicable rule, with that rule's ``MATCH_KEY``."""
    return select_evidence_columns(
        with_match_key(unpivot_valid_references(receipts), "gross_amount"),
        *MATCH_KEY,
        *extra_columns
    )


def with_match_key(references: DataFrame, amount_column: str) -> DataFrame:
    keyed = references.withColumns(
        {"match_priority": _rule_priority(), "amount": F.col(amount_column)}
    )
    return keyed.dropna(subset=["match_priority", "amount"])


def _rule_priority() -> Column:
    """Return the priority of the rule that applies to a reference.

    Reservations match online to online and non-online to non-online, and never match if the channel is null.
    """
    kind = F.col("reference_kind")
    priorities = MatchRule.PRIORITIES
    return (
        F.when(kind == INVOICE, priorities[MatchRule.INVOICE])
        .when(kind == ACQUIRER, priorities[MatchRule.ACQUIRER])
        .when(is_online(), priorities[MatchRule.GATEWAY])
        .when(~is_online(), priorities[MatchRule.RESERVATION])
    )


def rule_name() -> Column:
    names = {priority: rule for rule, priority in MatchRule.PRIORITIES.items()}
    return translate(F.col("match_priority"), names).alias("match_rule")


def candidates(
    lines: DataFrame, receipts: DataFrame, rules: Rules, hot_refs: HotKeys
) -> DataFrame:
    """Return every candidate combination of line, receipt line and rule.

    Lines with a hot reference first look up the dates that have receipts, so they are only joined to
    receipts within their window, and the resulting pairs are distributed across tasks.
    """
    lines = keyed_lines(lines)
    receipts = keyed_receipts(receipts).distinct()
    pairs = join_within_window(
        hot_refs.ordinary(lines), hot_refs.ordinary(receipts), MATCH_KEY, rules
    )
    if hot_refs:
        dated_lines = with_receipt_days(
            hot_refs.hot(lines), hot_refs.hot(receipts), MATCH_KEY, rules
        )
        pairs = pairs.unionByName(
            spreading_join(
                dated_lines, hot_refs.hot(receipts), [*MATCH_KEY, "receipt_date"]
            )
        )
    return pairs.select("*", rule_name())


def matches(
    lines: DataFrame, receipts: DataFrame, rules: Rules, hot_refs: HotKeys
) -> DataFrame:
    """Return the candidates that both sides rank first, by rule priority, then day gap, then id."""
    return match_keyed(
        keyed_lines(lines), keyed_receipts(receipts), rules, hot_refs
    ).select("*", rule_name())


def with_links(
    lines: DataFrame, receipts: DataFrame, rules: Rules, hot_refs: HotKeys
) -> DataFrame:
    """Return every line with its link as defined by ``matches``, or nulls if it is unmatched."""
    return linked_lines(Records.of(lines, receipts), rules, hot_refs)


def linked_lines(
    records: Records, rules: Rules, hot_refs: HotKeys | None = None
) -> DataFrame:
    """Compute ``with_links`` for ``Records``. ``hot_refs`` is computed if not provided.

    All candidates of a line or receipt line share its market and amount, so one shuffle on that price key covers
    every step, and staged records need no shuffle. Price keys with too many rows or pairs for one task fall back to
    joins, which distribute them by reference and id.
    """
    rows = records.rows.where(
        F.col("is_line") | (F.isnotnull("amount") & F.isnotnull("market_code"))
    )
    hot_prices = _find_hot_prices(rows)
    non_hot_rows = (
        hot_prices.ordinary(rows)
        if records.is_bucketed
        else hot_prices.ordinary(rows).repartition(*PRICE_KEY)
    )
    linked = _link_by_price(non_hot_rows, list(records.line_columns), rules)
    if not hot_prices:
        return linked
    hot_records = Records(
        hot_prices.hot(rows), records.line_columns, records.receipt_columns
    )
    hot_refs = (
        find_hot_references(hot_records.lines, hot_records.receipts)
        if hot_refs is None
        else hot_refs
    )
    links = matches(hot_records.lines, hot_records.receipts, rules, hot_refs).select(
        *LINK_COLUMNS
    )
    return linked.unionByName(
        splittable_join(hot_records.lines, links, [LINE_ID], "left")
    )


def _find_hot_prices(records: DataFrame) -> HotKeys:
    """Find price keys with too many rows or pairs. Both aggregations include the key, so they run within buckets."""
    is_invoice = F.col("reference_kind") == INVOICE
    has_reference = F.isnotnull("reference")
    pair_count = F.count_if(F.col("is_line") & has_reference).cast(
        "double"
    ) * F.count_if(~F.col("is_line"))
    keyed = unpivot_references(records).where(is_invoice | has_reference)
    reference_stats = keyed.groupBy(
        *PRICE_KEY, F.xxhash64("reference", "reference_kind")
    ).agg(F.count_if(is_invoice).alias("records"), pair_count.alias("pairs"))
    price_stats = reference_stats.groupBy(*PRICE_KEY).agg(
        F.sum("records").alias("records"), F.max("pairs").alias("pairs")
    )
    rows_per_core = (
        records.count() / records.sparkSession.sparkContext.defaultParallelism
    )
    exceeds_row_limit = F.col("records") > max(
        MAX_ROWS_PER_GROUP.of(records), _SHARE_OF_CORE * rows_per_core
    )
    return HotKeys.of(
        price_stats.where(
            exceeds_row_limit | (F.col("pairs") > MAX_PAIRS_PER_KEY.of(records))
        ),
        PRICE_KEY,
    )


def _link_by_price(
    records: DataFrame, line_columns: list[str], rules: Rules
) -> DataFrame:
    """Link lines to receipts with window functions. Every window includes the price key, so it sorts within buckets."""
    records = records.withColumn("gross_amount", F.col("amount"))
    is_line = F.col("is_line")
    # Always keep one representative row per line so that unmatched lines are preserved.
    representative_kind = F.when(F.isnotnull("invoice_ref"), INVOICE).otherwise(
        RESERVATION
    )
    is_representative = is_line & (F.col("reference_kind") == representative_kind)
    keyed = unpivot_references(records).withColumn("match_priority", _rule_priority())
    keyed = keyed.where(
        is_representative | (F.isnotnull("reference") & F.isnotnull("match_priority"))
    )

    key_window = Window.partitionBy(F.xxhash64(*MATCH_KEY), *MATCH_KEY)
    lines_with_receipts = keyed.withColumn(
        "offers", F.collect_list(F.when(~is_line, evidence())).over(key_window)
    ).where(is_line)
    pairs = lines_with_receipts.select(
        *line_columns, "reference_kind", "match_priority", F.inline_outer("offers")
    )
    day_gap = F.abs(F.datediff("receipt_date", "transaction_date"))
    pairs = pairs.withColumn("day_gap", F.when(day_gap <= rules.date_window(), day_gap))
    line_candidates = pairs.where(is_representative | F.isnotnull("day_gap"))

    cost = [F.isnull("day_gap"), *COST_COLUMNS]
    ranked = line_candidates.withColumn(
        "receipt_rank",
        F.rank().over(ordered_window([RECEIPT_ID, *PRICE_KEY], [*cost, LINE_ID])),
    )
    best_per_line = first_per_group(ranked, line_columns, [*cost, RECEIPT_ID]).select(
        "*", rule_name()
    )
    is_mutual_best = (
        F.isnotnull(LINE_ID) & F.isnotnull("day_gap") & (F.col("receipt_rank") == 1)
    )
    link_columns = (
        F.when(is_mutual_best, F.col(name)).alias(name)
        for name in (*EVIDENCE_COLUMNS, "match_rule")
    )
    return best_per_line.select(*line_columns, *link_columns).withColumnRenamed(
        "amount", "line_total"
    )


def match_keyed(
    lines: DataFrame, receipts: DataFrame, rules: Rules, hot_refs: HotKeys
) -> DataFrame:
    """Compute ``matches`` for rows that already have their ``MATCH_KEY``."""
    line_candidates, receipt_candidates = get_top_candidates(
        lines, receipts, rules, hot_refs
    )
    return select_mutual_best_matches(line_candidates, COST_COLUMNS, receipt_candidates)


def get_top_candidates(
    lines: DataFrame, receipts: DataFrame, rules: Rules, hot_refs: HotKeys
) -> tuple[DataFrame, DataFrame | None]:
    """Return enough line and receipt candidates to find the best match of every keyed row."""
    line_candidates = join_within_window(
        hot_refs.ordinary(lines), hot_refs.ordinary(receipts), MATCH_KEY, rules
    )
    if not hot_refs:
        return line_candidates, None
    shortlisted, receipt_candidates = shortlist_candidates(
        hot_refs.hot(lines), hot_refs.hot(receipts), MATCH_KEY, rules
    )
    return line_candidates.unionByName(shortlisted), receipt_candidates
