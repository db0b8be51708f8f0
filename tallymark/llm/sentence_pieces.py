"""SentencePiece encoding and decoding, with a max-plus parallel scan for large documents.

A large document is split into fixed-size chunks that are distributed across the cluster. Each chunk yields a small
transfer matrix of the best path weights between its entry and exit states. Combining the matrices associatively
determines the state at every boundary, after which each chunk backtraces its own part of the path.

A small document needs no shuffle. It is split at positions no piece can span, such as the start of a word, so each
chunk has a single state at either end. Both cases use the same lattice implementation.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallymark.llm.arrays import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from tallymark.llm.piece_lattice import (
    BLANK,
    Lattice,
    Vocabulary,
    compute_boundary_states,
)
from tallymark.llm.tasks import (
    slice_batches,
    map_batches,
    map_groups,
    map_records,
    configure_arrow_batch_size,
    sanitise_text,
    with_computed_columns,
)
from tallymark.llm.word_cache import WordCache, read_tokenizer_file
from tallymark.operators.staging import stage

_SPACE_MARK = "▁"
_LATTICE_BYTES = 2**16


class PieceModel:
    """A SentencePiece vocabulary and the mapping from token ids to bytes."""

    def __init__(
        self, vocabulary: Vocabulary, token_bytes: list[bytes], unknown_id: int
    ):
        self.vocabulary = vocabulary
        self._surfaces = pa.array(token_bytes, pa.large_binary())
        self._unknown_id = unknown_id

    @classmethod
    def load(cls, path: str | None = None, is_bpe: bool = True) -> "PieceModel":
        """Load a BPE model file, or a unigram model file if ``is_bpe`` is false.

        The model must use byte fallback and apply no normalisation other than adding a leading space.
        """
        model = SentencePieceProcessor(
            model_proto=read_tokenizer_file(path, "piece_bpe_32k.model")
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        pieces, token_bytes = {}, []
        for token_id in range(len(model)):
            text = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if model.is_byte(token_id):
                token_bytes.append(bytes([byte_ids.index(token_id)]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                token_bytes.append(model.decode([token_id]).encode())
            else:
                token_bytes.append(text.encode())
                pieces[text] = token_id, model.get_score(token_id)
        preserves_text = model.normalize("Ａ  ﬁ ") == "▁Ａ▁▁ﬁ▁"
        if not preserves_text or model.unk_id() in byte_ids:
            raise ValueError(
                "The model must fall back to bytes, and must not normalise texts."
            )
        return cls(Vocabulary(pieces, byte_ids, is_bpe), token_bytes, model.unk_id())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids. The texts must already include the leading space."""
        data, offsets = flatten_bytes(texts)
        is_word_start = data & 0xC0 != 0x80
        is_word_start[1:] &= ~self.vocabulary.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return to_list_array(*self._cache.encode(data, offsets, is_word_start))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes, stripping the leading space."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    @cached_property
    def _cache(self) -> WordCache:
        vocabulary = self.vocabulary

        def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            chunks = pc.utf8_replace_slice(words, 0, 0, BLANK)
            batches = slice_by_size(byte_lengths(chunks), _LATTICE_BYTES)
            ids, offsets = zip(
                *(
                    Lattice(vocabulary, chunks[batch], lead=1).backtrace()
                    for batch in batches
                )
            )
            return np.concatenate(ids), lengths_to_offsets(
                np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
            )

        return WordCache(encode_words)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    large_doc_bytes: int = 2**16,
    chunk_chars: int = 512,
) -> DataFrame:
    """Add an ``ids`` column of SentencePiece token ids, replacing any existing column of that name.

    Texts larger than ``large_doc_bytes`` are scanned in chunks of ``chunk_chars``. Neither setting affects the
    result, except for tie-breaking in a unigram model. Null or empty text yields no ids. Only the text is read, so
    duplicate rows and null document ids need no special handling. Empty input yields empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("ids").select(F.struct("*").alias("row"))
    is_large = F.coalesce(F.octet_length("row.text"), F.lit(0)) > large_doc_bytes
    encoded_small = with_computed_columns(
        rows.where(~is_large),
        _normalise_spaces("row.text"),
        lambda texts: {"ids": broadcast_model.value.encode(texts)},
        "ids array<int>",
    )
    large_docs = stage(
        rows.where(is_large).withColumn("giant", F.monotonically_increasing_id()),
        "giants",
    )
    encoded_large = _encode_large_documents(
        large_docs.select("giant", _normalise_spaces("row.text")),
        broadcast_model,
        model.vocabulary.longest,
        chunk_chars,
    )
    return encoded_small.unionByName(
        large_docs.join(encoded_large, "giant").drop("giant")
    ).select("row.*", "ids")


def decode_pieces(df: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode ``ids`` to text, adding or replacing the column named by ``into``.

    This is the inverse of ``encode_pieces``, except that U+2581 decodes to a space, as in SentencePiece. Null lists
    are treated as empty, control tokens are dropped, out-of-range ids decode as the unknown token, and invalid UTF-8
    is replaced with U+FFFD.
    """
    configure_arrow_batch_size(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    decoded = with_computed_columns(
        df,
        F.col("ids"),
        lambda ids: {into: broadcast_model.value.decode(ids)},
        f"`{into}` binary",
    )
    return decoded.withColumn(into, F.make_valid_utf8(F.col(into).cast("string")))


def _normalise_spaces(column: str) -> Column:
    text = F.concat(
        F.lit(" "), F.replace(sanitise_text(column), F.lit(_SPACE_MARK), F.lit(" "))
    )
    return F.when(F.col(column) != "", text).otherwise("").alias("text")


def _encode_large_documents(
    large_docs: DataFrame,
    broadcast_model: Broadcast,
    context_chars: int,
    chunk_chars: int,
) -> DataFrame:
    """Encode documents in parallel chunks, returning the ``giant`` join key and ``ids``.

    Only a document's transfer matrices and final token ids are collected in a single task.
    """

    def split_into_chunks(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_key, text in records:
            padded = BLANK * context_chars + text
            for chunk_index, start in enumerate(range(0, len(text), chunk_chars)):
                yield doc_key, chunk_index, padded[
                    start : start + chunk_chars + 2 * context_chars
                ]

    def build_lattices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, Lattice]]:
        for batch in slice_batches(batches, "text", _LATTICE_BYTES):
            columns = dict(zip(batch.schema.names, batch.columns))
            yield columns, Lattice(
                broadcast_model.value.vocabulary,
                batch["text"],
                context_chars,
                chunk_chars,
            )

    def compute_transfer_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for columns, lattice in build_lattices(batches):
            matrices = lattice.transfer_matrices()
            yield {
                **columns,
                "height": list(map(len, matrices)),
                "weights": [matrix.tobytes() for matrix in matrices],
            }

    def backtrace_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for columns, lattice in build_lattices(batches):
            yield {
                **columns,
                "ids": to_list_array(
                    *lattice.backtrace(
                        columns["entry"].to_numpy(), columns["exit"].to_numpy()
                    )
                ),
            }

    key_schema = "giant long, chunk int"
    chunks = stage(
        map_records(
            large_docs, split_into_chunks, f"{key_schema}, text string"
        ).repartition("giant", "chunk"),
        "chunks",
    )
    matrices = map_batches(
        chunks, compute_transfer_matrices, f"{key_schema}, height int, weights binary"
    )
    states = map_groups(
        matrices, "giant", _resolve_chunk_states, f"{key_schema}, entry int, exit int"
    )
    encoded_chunks = map_batches(
        chunks.join(states, ["giant", "chunk"]),
        backtrace_chunks,
        f"{key_schema}, ids array<int>",
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return encoded_chunks.groupBy("giant").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )


def _resolve_chunk_states(chunks: pa.Table) -> dict:
    chunks = chunks.sort_by("chunk")
    serialised_matrices = zip(
        chunks["weights"].to_pylist(), chunks["height"].to_pylist()
    )
    states = compute_boundary_states(
        [
            np.frombuffer(weights).reshape(height, -1)
            for weights, height in serialised_matrices
        ]
    )
    return {
        "giant": chunks["giant"],
        "chunk": chunks["chunk"],
        "entry": states[:-1],
        "exit": states[1:],
    }
