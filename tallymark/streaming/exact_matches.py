"""Incremental exact matching over streams of batch lines and receipt lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.matching import exact
from tallymark.matching.links import LINE_ID, PAIR_COLUMNS, RECEIPT_ID
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.hot_keys import HotKeys
from tallymark.operators.key_sets import KeySet
from tallymark.operators.limits import MAX_PAIRS_PER_KEY
from tallymark.operators.rows import first_per_group, union_all
from tallymark.operators.staging import stage
from tallymark.parsing import batch_lines, receipt_lines
from tallymark.sources.rules import Rules
from tallymark.sources.stored import AppendOnlyTable, KeyedTable
from tallymark.sources.tables import read_table
from tallymark.streaming.runtime import ExportStream

_MATCH_COLUMNS = (*PAIR_COLUMNS, "transaction_status", "match_rule", "evidence_date")


class ExactMatchStream(ExportStream):
    """Maintains exact matches by storing each record's best candidate, which new data can only improve.

    A micro-batch therefore compares only the records that share its match keys, and recomputes matches
    only for records whose best candidate changed. The gateway mapping and rules must not change.
    """

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        super().__init__(spark, data_dir, location)
        self.rules = Rules.from_folder(spark, data_dir)
        self.mapping = read_table(spark, data_dir, "raw_gateway_reference_mapping")
        self.lines = AppendOnlyTable(spark, f"{location}/keyed_lines")
        self.receipts = AppendOnlyTable(spark, f"{location}/keyed_receipts")
        self.line_choices = KeyedTable(spark, f"{location}/line_choices", [LINE_ID])
        self.receipt_choices = KeyedTable(
            spark, f"{location}/receipt_choices", [RECEIPT_ID]
        )
        self.matches = KeyedTable(spark, f"{location}/matches", [LINE_ID])

    def arrivals(self) -> DataFrame:
        lines = batch_lines.normalise(self.source("raw_payment_batches")).drop(
            *batch_lines.DETAIL_COLUMNS
        )
        receipts = receipt_lines.classify(
            receipt_lines.normalise(self.source("raw_receipts"))
        )
        receipts = receipts.drop(*receipt_lines.DETAIL_COLUMNS).withColumnRenamed(
            "export_date", "receipt_export_date"
        )
        return union_all(
            [
                lines.select(F.struct("*").alias("line")),
                receipts.select(F.struct("*").alias("receipt")),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = self._offers(*self._touched_records(batch_df, batch_id))
        line_updates, receipt_updates = run_concurrently(
            self.spark,
            [
                partial(
                    _upsert_best_candidates,
                    self.line_choices,
                    candidates,
                    RECEIPT_ID,
                    batch_id,
                ),
                partial(
                    _upsert_best_candidates,
                    self.receipt_choices,
                    candidates,
                    LINE_ID,
                    batch_id,
                ),
            ],
        )
        # Rematch a line if its best candidate changed, or if it became or stopped being a receipt line's best candidate.
        candidate_line_ids = receipt_updates.select(
            F.explode(F.array(LINE_ID, f"earlier.{LINE_ID}")).alias(LINE_ID)
        ).dropna()
        affected_line_ids = (
            line_updates.select(LINE_ID).union(candidate_line_ids).distinct()
        )
        best_per_line = stage(
            _read_best_candidates(self.line_choices, affected_line_ids, batch_id),
            "chosen",
        )
        best_per_receipt = _read_best_candidates(
            self.receipt_choices, best_per_line, batch_id
        )
        mutual_matches = best_per_line.join(
            best_per_receipt, [LINE_ID, RECEIPT_ID], "left_semi"
        )
        self.matches.upsert(
            mutual_matches.select(*_MATCH_COLUMNS),
            batch_id,
            removed_keys=affected_line_ids,
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _touched_records(self, batch_df: DataFrame, batch_id: int) -> list[DataFrame]:
        """Append the new records, and return all keyed lines and receipt lines that share a match key with them."""
        lines, receipts = (
            batch_df.where(F.isnotnull(side)).select(f"{side}.*").distinct()
            for side in batch_df.columns
        )
        mapping = KeySet.of(receipts, ["gateway_token"]).restrict(self.mapping)
        records_by_table = {
            self.lines: exact.keyed_lines(lines),
            self.receipts: exact.keyed_receipts(
                receipt_lines.resolve_reservations(receipts, mapping),
                "receipt_export_date",
            ),
        }
        appended_dfs = run_concurrently(
            self.spark,
            [
                partial(table.append, df, batch_id)
                for table, df in records_by_table.items()
            ],
        )
        if not self.lines.exists(before=batch_id):
            return appended_dfs
        affected_keys = KeySet.of(
            union_all(df.select(*exact.MATCH_KEY) for df in appended_dfs),
            exact.MATCH_KEY,
        )
        return [
            stage(affected_keys.restrict(table.read()), "touched")
            for table in records_by_table
        ]

    def _offers(self, lines: DataFrame, receipts: DataFrame) -> DataFrame:
        hot_keys = HotKeys.with_more_pairs(
            lines, receipts, exact.MATCH_KEY, MAX_PAIRS_PER_KEY.of(lines)
        )
        pairs = union_all(
            df
            for df in exact.get_top_candidates(lines, receipts, self.rules, hot_keys)
            if df is not None
        )
        candidates = pairs.select(
            *PAIR_COLUMNS,
            *exact.COST_COLUMNS,
            F.col("receipt_status").alias("transaction_status"),
            exact.rule_name(),
            F.greatest("export_date", "receipt_export_date").alias("evidence_date"),
        )
        return stage(candidates, "offers")


def _read_best_candidates(
    choices: KeyedTable, records: DataFrame, batch_id: int
) -> DataFrame:
    """Read the best candidates for ``records`` after this micro-batch. The first micro-batch needs no key filter."""
    return choices.read(
        only=(
            KeySet.of(records, choices.key) if choices.exists(before=batch_id) else None
        )
    )


def _upsert_best_candidates(
    choices: KeyedTable, offers: DataFrame, partner: str, batch_id: int
) -> DataFrame:
    """Upsert new or improved best candidates, and return them with the previous best in the ``earlier`` column."""
    sort_key = F.struct(*exact.COST_COLUMNS, partner)
    previous_best = offers.limit(0)
    if choices.exists(before=batch_id):
        previous_best = choices.read(
            before=batch_id, only=KeySet.of(offers, choices.key)
        )
    batch_best = first_per_group(offers, choices.key, [*exact.COST_COLUMNS, partner])
    joined = batch_best.join(
        previous_best.select(*choices.key, sort_key.alias("earlier")),
        list(choices.key),
        "left",
    )
    updates = stage(
        joined.where(F.isnull("earlier") | (sort_key < F.col("earlier"))),
        "improved-choices",
    )
    choices.upsert(updates.drop("earlier"), batch_id)
    return updates
