"""Queries that build the parsed and keyed layers from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.staging import stage
from tallymark.parsing import batch_lines, keys, receipt_lines
from tallymark.sources.tables import read_table


def parsed_payment_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, normalised batch lines with references extracted from their descriptions."""
    return batch_lines.parse(read_table(spark, data_dir, "raw_payment_batches"))


def receipt_line_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, normalised receipt lines with the token and references from the provider's text."""
    return receipt_lines.references(read_table(spark, data_dir, "raw_receipts"))


def parsed_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt lines with their reservation, exception type and reference resolution method."""
    mapping_df = read_table(spark, data_dir, "raw_gateway_reference_mapping")
    return receipt_lines.parse(read_table(spark, data_dir, "raw_receipts"), mapping_df)


def payment_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch lines with their primary reference, reference-and-amount keys and occurrence counters."""
    return keys.with_batch_line_keys(
        stage(parsed_payment_batch_lines(spark, data_dir), "parsed")
    )


def receipt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt lines with their primary reference, reference-and-amount keys and occurrence counters."""
    return keys.with_receipt_line_keys(
        stage(parsed_receipt_lines(spark, data_dir), "parsed")
    )
