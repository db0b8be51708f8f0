"""Readers for source tables, each stored in the data folder as a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.sources.schemas import TABLES

EXPORT_TABLES = ("raw_payment_batches", "raw_receipts", "raw_gateway_reference_mapping")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Exports:
    """The three raw exports that feed a reconciliation, before any cleaning or deduplication.

    ``loader`` returns an export by table name. It is called lazily, only for the tables a job uses.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Exports":
        return cls(lambda name: read_table(spark, data_dir, name))

    @property
    def payment_batches(self) -> DataFrame:
        return self.table("raw_payment_batches")

    @property
    def receipts(self) -> DataFrame:
        return self.table("raw_receipts")

    @property
    def gateway_mapping(self) -> DataFrame:
        return self.table("raw_gateway_reference_mapping")

    @property
    def spark(self) -> SparkSession:
        return self.receipts.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in EXPORT_TABLES}

    def known_by(self, cutoff: date) -> "Exports":
        """Return the exports filtered to rows exported on or before ``cutoff``."""
        return Exports(
            lambda name: self.table(name).where(F.col("export_date") <= cutoff)
        )
