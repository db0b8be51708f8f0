"""Predict which open lines will clear automatically once late-arriving files are loaded."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.controls import diagnosis
from tallymark.learning import trees
from tallymark.matching.links import LINE_ID
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.joins import null_safe_join
from tallymark.operators.key_filters import KeyFilter
from tallymark.operators.rows import union_all
from tallymark.operators.staging import ZSTD_OPTIONS, stage
from tallymark.parsing.references import REFERENCE_COLUMNS
from tallymark.plans.cascade import Cascade
from tallymark.plans.timeline import Timeline
from tallymark.sources.rules import Rules
from tallymark.sources.tables import Exports
from tallymark.vocabulary import Channel, Status

# Training snapshots are taken this many days before the cutoff. Most late files arrive within three weeks.
LOOKBACK_DAYS = (21, 35)
NO_HISTORY_PROBABILITY = 0.5


def predict_clearance(exports: Exports, rules: Rules, cutoff: date) -> DataFrame:
    """Return the lines open at ``cutoff``, each with its probability of eventually being matched.

    Training data comes from replaying the reconciliation as of each lookback date. The lines open on
    that date get point-in-time features and are labelled with their status at the cutoff. Data
    exported after the cutoff is never read.
    """
    timeline = Timeline(exports.known_by(cutoff), rules)
    as_of_dates = [
        cutoff,
        *(cutoff - timedelta(days=lookback) for lookback in LOOKBACK_DAYS),
    ]
    (current_cascade, scoring_df), *history = run_concurrently(
        exports.spark,
        [partial(_build_features_as_of, timeline, as_of) for as_of in as_of_dates],
    )

    uncleared_df = current_cascade.unsettled_lines.select(
        LINE_ID, F.lit(False).alias("label")
    )
    training_df = union_all(features_df for _, features_df in history).join(
        uncleared_df, LINE_ID, "left"
    )
    training_df = stage(
        training_df.fillna({"label": True}).drop(LINE_ID),
        "clearance-examples",
        **ZSTD_OPTIONS,
    )
    if training_df.isEmpty():
        predictions_df = scoring_df.withColumn(
            "clear_probability", F.lit(NO_HISTORY_PROBABILITY)
        )
    else:
        predictions_df = trees.predict_mean(
            training_df, scoring_df, _build_feature_conditions(), "clear_probability"
        )
    return predictions_df.select(
        LINE_ID, "market_code", "line_total", "match_status", "clear_probability"
    )


def _build_features_as_of(timeline: Timeline, as_of: date) -> tuple[Cascade, DataFrame]:
    """Return the matching cascade at ``as_of`` and its open lines with age, cause and batch open percentage."""
    cascade = timeline.cascade_at(as_of, keeps_matches=False)
    causes_df = diagnosis.diagnose_open_lines(
        cascade.open_lines, cascade.receipts, timeline.mapping_at(as_of), cascade.rules
    )
    diagnosed_df = cascade.open_lines.join(
        causes_df.select(LINE_ID, "cause"), LINE_ID, "left"
    )

    join_keys = ("payment_batch_id", "transaction_date")
    batch_lines_df = KeyFilter.of(cascade.open_lines, join_keys).possible(cascade.lines)
    indicators_df = union_all(
        [
            batch_lines_df.withColumn("line", F.lit(1)),
            cascade.open_lines.withColumn("open", F.lit(100)),
        ]
    )
    percent_open_df = indicators_df.groupBy(*join_keys).agg(
        (F.sum("open") / F.sum("line")).alias("percent_open")
    )
    features_df = null_safe_join(diagnosed_df, percent_open_df, join_keys).withColumn(
        "age", F.datediff(F.lit(as_of), "transaction_date")
    )
    return cascade, stage(features_df.drop(*join_keys), "open-lines", **ZSTD_OPTIONS)


def _build_feature_conditions() -> trees.FeatureConditions:
    return {
        **trees.one_hot_features("match_status", [Status.MISSING_REFERENCE]),
        **trees.one_hot_features("cause", diagnosis.CAUSES),
        **trees.one_hot_features(
            "channel_type", (Channel.ONLINE, Channel.CARD_PRESENT)
        ),
        **trees.threshold_features(
            "age", F.col("age"), (-1, 0, 1, 2, 3, 5, 7, 14, 21, 30)
        ),
        **trees.threshold_features("percent open", F.col("percent_open"), (25, 50, 75)),
        **{f"has {name}": F.isnotnull(name) for name in REFERENCE_COLUMNS},
        "is a refund": F.col("line_total") < 0,
    }
