"""Tokenize documents with byte-level BPE and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymark.llm.arrays import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tallymark.llm.tasks import slice_batches, map_batches, sanitise_text
from tallymark.llm.word_cache import WordCache, read_tokenizer_file
from tallymark.llm.words import WHITE_SPACE, byte_membership_mask

_CLOSING_PUNCTUATION = b".,;:!?"
_ASCII_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEADS = bytes(range(0xC3, 0xE0))
# Limit the input per call because the tokenizer uses hundreds of bytes of memory per input byte.
_BYTES_PER_CALL = 2**15


class ByteLevelTokenizer:
    """A ``tokenizers`` wrapper that caches encodings per word and produces the same ids as encoding whole texts.

    This is safe because the pre-tokenizer regex always splits between a visible character and whitespace, and between
    a letter and closing punctuation.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        added_token_bytes = b"".join(
            token["content"].encode() for token in config["added_tokens"]
        )
        strips_whitespace = any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        spans_words = strips_whitespace or set(added_token_bytes) & set(
            WHITE_SPACE + _CLOSING_PUNCTUATION
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or spans_words
        ):
            raise ValueError(
                "Only byte-level tokenizers that leave the text as it is are supported."
            )
        self._definition = json.dumps({**config, "truncation": None, "padding": None})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        data, offsets = flatten_bytes(texts)
        after_visible, after_letter = np.zeros((2, len(data)), bool)
        after_visible[1:] = byte_membership_mask(data[:-1], _VISIBLE_ASCII)
        after_visible[2:] |= byte_membership_mask(data[:-2], _TWO_BYTE_LEADS)
        after_letter[1:] = byte_membership_mask(data[:-1], _ASCII_LETTERS)
        is_boundary = (after_visible & byte_membership_mask(data, WHITE_SPACE)) | (
            after_letter & byte_membership_mask(data, _CLOSING_PUNCTUATION)
        )
        return self._cache.encode(data, offsets, is_boundary)

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        added_tokens = tokenizer.get_added_tokens_decoder()
        token_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            token_lengths[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )

        def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            word_lengths, ids = byte_lengths(words), []
            for chunk in slice_by_size(word_lengths, _BYTES_PER_CALL):
                # encode_batch_fast skips token strings and offsets, which aren't needed.
                batch = [words[chunk].to_pylist()]
                ids += tokenizer.encode_batch_fast(
                    batch, is_pretokenized=True, add_special_tokens=False
                )[0].ids
            ids = np.array(ids)
            return ids, np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), lengths_to_offsets(word_lengths)
            )

        return WordCache(encode_words)


def tokenize_into_pieces(
    docs: DataFrame, max_length: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit ints).

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``max_length`` tokens are
    split, with the remainder in the first piece. Null text is treated as empty and yields one single-token piece.
    Every row is processed independently, including duplicates and rows with a null id. Other columns are ignored.
    Empty input produces empty output.
    """
    tokenizer = ByteLevelTokenizer(
        read_tokenizer_file(tokenizer_path, "byte_bpe_50k.json").decode()
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
            )
            starts = np.maximum(ends - max_length, 0)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], end_id),
                    lengths_to_offsets(ends - starts),
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    return map_batches(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
