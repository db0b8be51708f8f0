"""Running balance of expected versus received amounts for each reservation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.money import sum_or_zero
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.operators.key_sets import KeySet
from tallymark.operators.rows import union_all
from tallymark.parsing import batch_lines, receipt_lines
from tallymark.sources.stored import KeyedTable
from tallymark.sources.tables import read_table
from tallymark.streaming.counting import add_to_totals, deduplicate_stream
from tallymark.streaming.runtime import ExportStream

_BOOKING_KEY = ("market_code", "reservation_ref")


class ReservationBalanceStream(ExportStream):
    """Updates balances from batch lines and accepted receipt lines, deduplicated using Spark's state store."""

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        super().__init__(spark, data_dir, location)
        self.mapping = read_table(spark, data_dir, "raw_gateway_reference_mapping")
        self.balances = KeyedTable(spark, f"{location}/balances", _BOOKING_KEY)

    def arrivals(self) -> DataFrame:
        lines = batch_lines.normalise(self.source("raw_payment_batches")).select(
            LINE_ID, *_BOOKING_KEY, "line_total"
        )
        accepted = receipt_lines.normalise(self.source("raw_receipts")).where(
            receipt_lines.is_accepted()
        )
        receipts = accepted.select(*receipt_lines.RESOLUTION_INPUTS, "gross_amount")
        return deduplicate_stream(
            union_all([lines.dropna(), receipts]), LINE_ID, RECEIPT_ID
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        receipts = batch_df.where(F.isnotnull(RECEIPT_ID)).drop("reservation_ref")
        resolved = receipt_lines.resolve_reservations(
            receipts, KeySet.of(receipts, ["gateway_token"]).restrict(self.mapping)
        )
        amount_dfs = [
            batch_df.select(*_BOOKING_KEY, "line_total").dropna(),
            resolved.select(*_BOOKING_KEY, "gross_amount").dropna(),
        ]
        by_reservation = union_all(amount_dfs).groupBy(*_BOOKING_KEY)
        increments = by_reservation.agg(
            F.count("line_total").alias("line_count"),
            sum_or_zero("line_total").alias("expected_amount"),
            F.count("gross_amount").alias("receipt_line_count"),
            sum_or_zero("gross_amount").alias("received_amount"),
        )
        balance = F.col("expected_amount") - F.col("received_amount")
        add_to_totals(
            self.balances, increments.withColumn("balance", balance), batch_id
        )

    def result(self) -> DataFrame:
        """Return the reservations with a non-zero balance."""
        return self.balances.read().where(F.col("balance") != 0)
