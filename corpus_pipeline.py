"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema, including any
extra columns. Null text is treated as empty. See each operator for how it handles duplicate or missing ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm.corpus import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    read_corpus_table,
    read_toxicity_training_labels,
)
from tallymark.llm.exact_dedup import deduplicate_exact
from tallymark.llm.near_dedup import deduplicate_minhash
from tallymark.llm.packing import pack_items
from tallymark.llm.suffix_dedup import remove_repeated_bytes
from tallymark.llm.token_pieces import tokenize_into_pieces
from tallymark.llm.toxicity import fit_toxicity, score_toxicity
from tallymark.operators.staging import new_scratch_path, scratch_scope, write_and_read


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic."""
    model = fit_toxicity(docs, read_toxicity_training_labels(spark, sf_dir))
    return (
        score_toxicity(docs.select("text", _pack_row_struct()), model)
        .where("predicted = 0")
        .select("row.*")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return deduplicate_exact(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return deduplicate_minhash(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and drop documents this empties."""
    packed_docs = docs.select(
        "doc_id", "text", _pack_row_struct().dropFields("text").alias("row")
    )
    deduped = remove_repeated_bytes(packed_docs, whole_characters=True).where(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    is_modified = F.col("n_removed") > 0
    deduped_text = F.col("kept_bytes").cast("string")
    row = F.col("row").withField(
        "text", F.when(is_modified, deduped_text).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length(deduped_text)).otherwise(F.col("row.n_chars")),
        )
    return deduped.select(*(row[name].alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the pieces, with their token ids, into sequences of at most 1,024 tokens."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    packed = pack_items(pieces, SEQUENCE_TOKENS).placed.withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_and_read(stage_fn(spark, docs, sf_dir), output_path)
    return docs


def _pack_row_struct() -> Column:
    """Pack all columns into a struct so that an operator's output columns cannot overwrite them."""
    return F.struct("*").alias("row")
