"""Register of all escalations, tracking when each was raised and when later data cleared it."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.controls import mapping_reviews, open_items, receipt_reviews
from tallymark.functions.money import TOTAL_TYPE
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.joins import null_safe_join
from tallymark.operators.rows import union_all
from tallymark.operators.staging import scratch_scope, stage
from tallymark.plans.reconciliation import Reconciliation
from tallymark.sources.rules import Rules
from tallymark.sources.stored import KeyedTable
from tallymark.sources.tables import Exports

_ESCALATION_KEY = ("trigger_name", "market_code", "item_id")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for escalating open lines above ``materiality`` or after ``review_days``, unmapped tokens on at
    least ``escalate_from`` receipt lines, and variances above ``rounding``."""

    materiality: Decimal
    review_days: int
    escalate_from: int
    rounding: Decimal


class EscalationRegister:
    """Persistent escalation register. A run dated on or before the last processed date is a no-op."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.items = KeyedTable(spark, f"{location}/register", _ESCALATION_KEY)

    def run(
        self, exports: Exports, rules: Rules, run_date: date, thresholds: Thresholds
    ) -> None:
        """Raise or reopen escalations triggered by exports up to ``run_date``, and clear those no longer triggered."""
        if run_date.toordinal() < self.items.folder.next_number():
            return
        with scratch_scope(self.spark):
            reconciliation = Reconciliation(exports.known_by(run_date), rules)
            raised = stage(
                find_escalations(reconciliation, run_date, thresholds), "raised"
            )
            run_date_col = F.lit(run_date)
            date_columns = {
                "first_raised": run_date_col,
                "last_raised": run_date_col,
                "cleared_on": F.lit(None).cast("date"),
            }
            updates = raised.withColumns(date_columns)
            if self.items.exists():
                existing = self.read()
                joined = null_safe_join(
                    raised,
                    existing.select(*_ESCALATION_KEY, "first_raised"),
                    _ESCALATION_KEY,
                    "left",
                )
                cleared = null_safe_join(
                    existing.where(F.isnull("cleared_on")),
                    raised.select(*_ESCALATION_KEY),
                    _ESCALATION_KEY,
                    "left_anti",
                )
                updates = joined.withColumns(
                    {
                        **date_columns,
                        "first_raised": F.coalesce("first_raised", run_date_col),
                    }
                )
                updates = updates.unionByName(
                    cleared.withColumn("cleared_on", run_date_col)
                )
            self.items.upsert(updates, run_date.toordinal())

    def read(self) -> DataFrame:
        return self.items.read()


def find_escalations(
    run: Reconciliation, as_of: date, thresholds: Thresholds
) -> DataFrame:
    """Return ``trigger_name``, ``market_code``, ``item_id`` and ``amount`` for each escalation in a reconciliation."""
    cascade = run.cascade
    lines = open_items.filter_material_or_aged(
        cascade.open_lines, as_of, thresholds.materiality, thresholds.review_days
    )
    tokens = mapping_reviews.find_missing_mappings(
        run.receipts, run.exports.gateway_mapping, thresholds.escalate_from
    )
    variances = run.with_receipt_details(
        cascade.variance_matches, "net_amount", few=True
    )
    variances = receipt_reviews.classify_variances(
        variances, run.rules, thresholds.rounding
    )
    attempts = stage(
        receipt_reviews.select_rejection_candidates(run.receipts), "attempts"
    )
    timestamped_attempts = run.with_receipt_details(
        attempts, "transaction_time", few=True
    )
    unresolved_rejections = receipt_reviews.find_unresolved_rejections(
        timestamped_attempts
    )
    chargebacks = receipt_reviews.trace_chargeback_origins(
        run.receipts, cascade.line_outcomes
    )
    triggers = {
        "HIGH_VALUE": (lines.where("is_material"), LINE_ID, "line_total"),
        "AGED": (lines.where("is_aged"), LINE_ID, "line_total"),
        "MISSING_MAPPING": (tokens.where("escalate"), "gateway_token", "gross_amount"),
        "UNEXPLAINED_VARIANCE": (
            variances.where("escalate"),
            LINE_ID,
            "variance_amount",
        ),
        "REJECTED_UNPAID": (unresolved_rejections, RECEIPT_ID, "gross_amount"),
        "ALLOCATED_CHARGEBACK": (
            chargebacks.where("finding = 'ALLOCATED'"),
            RECEIPT_ID,
            "gross_amount",
        ),
    }
    return union_all(
        df.select(
            F.lit(name), "market_code", id_col, F.col(amount_col).cast(TOTAL_TYPE)
        ).toDF(*_ESCALATION_KEY, "amount")
        for name, (df, id_col, amount_col) in triggers.items()
    )
