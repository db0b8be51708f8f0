"""Small test corpora and helpers for the text operators. All texts defined here are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "  two\twords \n",
    "é ü  à ж　 日本語 😀 é ",
    "nul\0inside",
    "it's 12.50, isn't it?!  <|endoftext|>x <s>\r\n\r\n",
    "a" * 300,
    "ab " * 200,
    " " * 70 + "x" + " " * 40,
]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition documents DataFrame, adding constant ``extra_columns`` to test name collisions."""
    docs = spark.createDataFrame(to_arrow_table(documents), SCHEMA).repartition(3)
    return docs.withColumns({name: F.lit("own") for name in extra_columns})


def to_arrow_table(documents: Iterable[Document]) -> pa.Table:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    return pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi né tu ßa ви"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_edge_case_corpus(seed: int = 0, size: int = 60) -> list[Document]:
    """Generate documents with shared passages, edge-case texts, duplicate texts and rows, and duplicate or null IDs."""
    rng = Random(seed)
    passages = [generate_text(rng, rng.randint(3, 90)) for _ in range(12)]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            (
                rng.choice(passages)
                if rng.random() < 0.5
                else generate_text(rng, rng.randint(1, 30))
            )
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(size)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *rng.sample(texts, 8)]
    documents = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    longest = max(passages, key=len)
    id_edge_cases = [
        (None, longest),
        (None, None),
        (documents[0][0], longest),
        (2**63 - 1, longest),
        (-(2**63), passages[0]),
    ]
    return documents + documents[:4] + id_edge_cases


def load_sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def query_duckdb(statement: str, **tables: pa.Table) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(statement)


def load_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))
