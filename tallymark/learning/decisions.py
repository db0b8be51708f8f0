"""Suggest decisions for review lines based on past analyst decisions for similar lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.controls import diagnosis
from tallymark.learning import trees
from tallymark.matching.links import LINE_ID
from tallymark.matching.outcomes import has_status
from tallymark.operators.joins import splittable_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.staging import stage
from tallymark.parsing.references import REFERENCE_COLUMNS
from tallymark.plans.reconciliation import Reconciliation
from tallymark.reports.notes import get_latest_notes
from tallymark.sources.rules import Rules
from tallymark.vocabulary import Channel, Status

# Decisions are hashed into this many class labels, so training cost is independent of their cardinality. A collision
# only removes the tree's incentive to separate two decisions; suggestions are counted from the original values.
_DECISION_HASH_BUCKETS = 251

_AMOUNT_COLUMNS = ("line_total", "receipt_amount", "variance_amount")
_FEATURE_INPUT_COLUMNS = (
    "match_status",
    "market_code",
    "channel_type",
    *_AMOUNT_COLUMNS,
    *REFERENCE_COLUMNS,
)


def suggest_decisions(run: Reconciliation, notes: DataFrame, cutoff: date) -> DataFrame:
    """Return a suggested decision and confidence for each unmatched line with no decision before ``cutoff``."""
    decision_notes = notes.where(
        F.isnotnull("decision") & (F.col("noted_at").cast("date") < cutoff)
    )
    causes_df = diagnosis.diagnose_open_lines(
        run.cascade.open_lines, run.receipts, run.exports.gateway_mapping, run.rules
    )
    outcomes = run.cascade.line_outcomes.select(LINE_ID, *_FEATURE_INPUT_COLUMNS)
    is_match = has_status(Status.MATCH)
    prefiltered_matches = KeyFilter.of(decision_notes, [LINE_ID]).possible(
        outcomes.where(is_match)
    )
    lines = (
        outcomes.where(~is_match)
        .union(prefiltered_matches)
        .join(get_latest_notes(decision_notes, "decision"), LINE_ID, "left")
    )
    lines = lines.where(~is_match | F.isnotnull("decision"))
    lines = stage(
        lines.join(
            causes_df.select(LINE_ID, "cause", "related_receipt_lines"), LINE_ID, "left"
        ),
        "review-lines",
    )
    training_df = lines.where(F.isnotnull("decision"))
    if training_df.isEmpty():
        lines = lines.withColumn("leaf", F.lit(0))
    else:
        training_df = training_df.withColumn(
            "label", F.pmod(F.xxhash64("decision"), F.lit(_DECISION_HASH_BUCKETS))
        )
        lines = trees.predict_leaf(
            training_df,
            _DECISION_HASH_BUCKETS,
            lines,
            _build_feature_conditions(run.rules),
        )
    lines = stage(
        lines.select(LINE_ID, "match_status", "decision", "leaf"), "sorted-review-lines"
    )
    suggestions_df = splittable_join(
        lines.where(F.isnull("decision")),
        _get_most_frequent_decisions(lines),
        ["leaf"],
        "left",
    )
    return suggestions_df.select(
        LINE_ID, "match_status", "suggested_decision", "confidence"
    )


def _get_most_frequent_decisions(lines: DataFrame) -> DataFrame:
    """Return the most frequent decision per leaf, with its relative frequency as the confidence."""
    counts = lines.where(F.isnotnull("decision")).groupBy("leaf", "decision").count()
    most_frequent = F.min(F.struct(-F.col("count"), "decision"))["decision"].alias(
        "suggested_decision"
    )
    return counts.groupBy("leaf").agg(
        most_frequent, (F.max("count") / F.sum("count")).alias("confidence")
    )


def _build_feature_conditions(rules: Rules) -> trees.FeatureConditions:
    variance = F.abs("variance_amount")
    percent_received = F.try_divide(100 * F.col("receipt_amount"), F.col("line_total"))
    return {
        **trees.one_hot_features("match_status", Status.ALL),
        **trees.one_hot_features("cause", diagnosis.CAUSES),
        **trees.one_hot_features(
            "channel_type", (Channel.ONLINE, Channel.CARD_PRESENT)
        ),
        **trees.threshold_features(
            "related receipts", F.col("related_receipt_lines"), (0, 1, 4)
        ),
        **trees.threshold_features(
            "amount", F.col("line_total"), (0, 25, 50, 100, 250, 1000)
        ),
        **trees.threshold_features("variance", variance, (1, 5, 25, 100)),
        **trees.threshold_features(
            "percent received", percent_received, (70, 95, 100, 130)
        ),
        **{f"has {name}": F.isnotnull(name) for name in REFERENCE_COLUMNS},
        "amount is the fee": F.col("line_total") == rules.cancellation_fee(),
        "variance is the fee": variance == rules.cancellation_fee(),
    }
