"""Lines and receipt lines in a single table, keyed by price (amount and market)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage_cobucketed

PRICE_KEY = ("amount", "market_code")


@dataclass(frozen=True)
class Records:
    """The union of lines and receipt lines in ``rows``, distinguished by the ``is_line`` column."""

    rows: DataFrame
    line_columns: Sequence[str]
    receipt_columns: Sequence[str]
    is_bucketed: bool = False

    @classmethod
    def of(cls, lines: DataFrame, receipts: DataFrame) -> "Records":
        line_rows = lines.withColumnRenamed("line_total", "amount")
        receipt_rows = receipts.withColumnRenamed("gross_amount", "amount")
        rows = union_all(
            [
                line_rows.withColumn("is_line", F.lit(True)),
                receipt_rows.withColumn("is_line", F.lit(False)),
            ]
        )
        return cls(rows, line_rows.columns, receipt_rows.columns)

    def staged(self, num_buckets: int) -> "Records":
        """Stage the records bucketed by ``PRICE_KEY``, so aggregations and windows that include it avoid a shuffle."""
        return replace(
            self,
            rows=stage_cobucketed(PRICE_KEY, num_buckets, records=self.rows)[0],
            is_bucketed=True,
        )

    def where(self, condition: Column, *drop_columns: str) -> "Records":
        """Filter the records by ``condition`` and drop the given columns."""
        columns_per_side = (
            [name for name in columns if name not in drop_columns]
            for columns in (self.line_columns, self.receipt_columns)
        )
        return Records(
            self.rows.where(condition).drop(*drop_columns),
            *columns_per_side,
            self.is_bucketed
        )

    @cached_property
    def lines(self) -> DataFrame:
        return (
            self.rows.where("is_line")
            .select(*self.line_columns)
            .withColumnRenamed("amount", "line_total")
        )

    @cached_property
    def receipts(self) -> DataFrame:
        return (
            self.rows.where("NOT is_line")
            .select(*self.receipt_columns)
            .withColumnRenamed("amount", "gross_amount")
        )
