"""Queries that run each operator with its production settings on a full table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm.corpus import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    is_language_holdout,
    is_toxicity_holdout,
    read_corpus_table,
    read_toxicity_training_labels,
)
from tallymark.llm.exact_dedup import ExactDedupStream
from tallymark.llm.language_id import fit_languages, identify_languages
from tallymark.llm.near_dedup import find_near_duplicate_groups
from tallymark.llm.packing import pack_items
from tallymark.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tallymark.llm.signatures import MinHash
from tallymark.llm.substring_dedup import remove_repeated_words
from tallymark.llm.suffix_dedup import remove_repeated_bytes
from tallymark.llm.token_pieces import tokenize_into_pieces
from tallymark.llm.top_k import quantise, top_k_search
from tallymark.llm.toxicity import fit_toxicity, score_toxicity
from tallymark.llm.web_archive import WebArchive
from tallymark.operators.staging import new_scratch_path, stage
from tallymark.sources.tables import table_path


def exact_duplicates(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences.

    If ``state_path`` is set, state persists across runs and later runs process only new files.
    """
    stream = ExactDedupStream(
        spark,
        table_path(data_dir, "documents"),
        state_path or new_scratch_path(spark, "exact-dedup"),
    )
    return stream.run().select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by integer inner product for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), scale=1024).alias("vector")
    )
    return top_k_search(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams, and flag the one retained in each cluster."""
    groups = find_near_duplicate_groups(
        _texts(spark, data_dir), MinHash(shingle_words=2, percent=80)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the 25% holdout set's labels."""
    docs = _texts(spark, data_dir)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_toxicity_training_labels(spark, data_dir)),
        threshold=0.3,
    )
    n_passages = F.size("passages").alias("n_passages")
    return scored.select(
        "doc_id", is_toxicity_holdout(), "score", "predicted", n_passages
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows duplicated from earlier documents, and hash the remainder."""
    deduplicated = remove_repeated_words(_texts(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Archive all pages, read each back by URL, and return its record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive(spark, archive_path or new_scratch_path(spark, "web-archive"))
    archive.write(pages, captured_at=datetime.now(UTC))
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return archive.read_urls(pages).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings duplicated from earlier documents, and hash the remainder."""
    deduplicated = remove_repeated_bytes(_texts(spark, data_dir), window=50)
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    model = PieceModel.load(model_path)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = encode_pieces(_texts(spark, data_dir), model).select(
        "doc_id", "ids", digest.alias("text_sha256")
    )
    # Stage the ids before decoding so each core needs only one Python worker, and one copy of the encoder's caches.
    return decode_pieces(stage(encoded, "piece-ids"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        digest.alias("decoded_sha256"),
        (digest == F.col("text_sha256")).alias("round_trip"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Bin-pack tokenised document pieces into 1,024-token sequences and return each piece's placement."""
    pieces = tokenize_into_pieces(
        _texts(spark, data_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, tokenizer_path
    )
    return pack_items(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).placed


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted without the held-out third of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = is_language_holdout()
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.where(~is_holdout))
    )
    return predictions.select("doc_id", is_holdout, "lang_pred", "score")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
