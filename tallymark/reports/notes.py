"""Analyst review notes on batch lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.matching.links import LINE_ID


def get_latest_notes(notes: DataFrame, *columns: str) -> DataFrame:
    """Return each line's ``note_count`` with the ``note_id`` and requested columns of its latest note.

    Notes are ordered by ``noted_at``, with ``note_id`` as the tiebreaker.
    """
    latest_note = F.max(F.struct("noted_at", "note_id", *columns))
    by_line = notes.where(F.isnotnull(LINE_ID)).groupBy(LINE_ID)
    aggregated = by_line.agg(
        F.count("*").alias("note_count"), latest_note.alias("latest")
    )
    return aggregated.select(LINE_ID, "note_count", "latest.*").drop("noted_at")
