"""Shared tokenizer utilities: file loading and a cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import to_binary_array, distinct, flatten_bytes

ID_TYPE = np.dtype("<i4")

_CACHE_BYTES = 96 * 2**20
# Python's memory overhead per cache entry, excluding its content.
_ENTRY_BYTES = 140


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder with {default_name}."
        )
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class WordCache:
    """A cache of token ids per word, cleared when full. A word is a text span whose boundaries no token crosses.

    ``encode_words`` takes uncached words as strings and returns their flattened token ids and per-word offsets.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text token offsets of the texts at ``text_offsets`` in ``data``.

        A word starts at the beginning of each text and wherever ``is_word_start`` is set.
        """
        is_word_start[text_offsets[text_offsets < len(data)]] = True
        word_starts = np.flatnonzero(is_word_start)
        codes, words = distinct(
            to_binary_array(data, np.append(word_starts, len(data)))
        )
        ids, offsets = flatten_bytes(self._look_up(words).take(codes))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_starts, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        keys = words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(encoded, None))
        if len(misses):
            uncached_words = words.take(misses).view(pa.large_string())
            ids, offsets = self._encode_words(uncached_words)
            encoded[misses] = to_binary_array(ids.astype(ID_TYPE), offsets).to_numpy(
                zero_copy_only=False
            )
            self._known.update(zip(keys[misses], encoded[misses]))
            self._size += (
                uncached_words.nbytes
                + len(ids) * ID_TYPE.itemsize
                + len(misses) * _ENTRY_BYTES
            )
        return pa.array(encoded, pa.large_binary())
