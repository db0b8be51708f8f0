"""Deduplication and running totals for exactly-once streaming aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.operators.key_sets import KeySet
from tallymark.sources.stored import KeyedTable


def deduplicate_stream(stream: DataFrame, *id_columns: str) -> DataFrame:
    """Emit the first occurrence of each ID and drop duplicates, however late. Only the IDs are kept in state."""
    return stream.dropDuplicates(list(id_columns))


def add_to_totals(totals: KeyedTable, increments: DataFrame, batch_id: int) -> None:
    """Add ``increments`` (one row per key) to the stored totals, summing all non-key columns."""
    if totals.exists(before=batch_id):
        previous_totals = totals.read(
            before=batch_id, only=KeySet.of(increments, totals.key)
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in totals.key
        ]
        increments = (
            increments.unionByName(previous_totals).groupBy(*totals.key).agg(*sum_exprs)
        )
    totals.upsert(increments, batch_id)
