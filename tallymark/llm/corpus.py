"""Corpus table readers, holdout folds and training sequence constants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_toxicity_holdout())


def is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def is_language_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold_index: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null ``doc_id`` belongs to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold_index)
        .alias("held_out")
    )
