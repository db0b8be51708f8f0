"""A review queue and daily totals of chargebacks, rejections and cancellation-fee receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.matching.links import RECEIPT_ID
from tallymark.parsing import receipt_lines
from tallymark.reports.bi import EXCEPTION_KEY, summarise_exceptions
from tallymark.sources.stored import AppendOnlyTable, KeyedTable
from tallymark.streaming.counting import add_to_totals, deduplicate_stream
from tallymark.streaming.runtime import ExportStream
from tallymark.vocabulary import ExceptionType


class ReceiptExceptionStream(ExportStream):
    """Deduplicates exception lines using Spark's state store and adds each micro-batch to the totals."""

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        super().__init__(spark, data_dir, location)
        self.review_queue = AppendOnlyTable(spark, f"{location}/review_queue")
        self.totals = KeyedTable(spark, f"{location}/totals", EXCEPTION_KEY)

    def arrivals(self) -> DataFrame:
        lines = receipt_lines.classify(
            receipt_lines.normalise(self.source("raw_receipts"))
        )
        return deduplicate_stream(
            lines.where(F.col("receipt_exception_type") != ExceptionType.STANDARD),
            RECEIPT_ID,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(
            self.totals,
            summarise_exceptions(self.review_queue.append(batch_df, batch_id)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read()
