"""Vectorized word splitting and sliding-window fingerprints."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tallymark.llm.arrays import to_binary_array, distinct, flatten_bytes

WHITE_SPACE = b" \t\n\v\f\r"

# Odd 64-bit multipliers with well-distributed bits: the golden ratio and the first SplitMix64 constant.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as a flat, ordered array with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split ``texts`` into maximal runs of bytes not in ``separators``. A null text has no words."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = byte_membership_mask(
            data, bytes(set(range(256)) - set(separators))
        )
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = text_offsets[text_offsets < len(data)]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = data[is_word_byte]
        words = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return cls(words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word."""
        codes, vocabulary = distinct(self.values)
        return fingerprints(vocabulary).take(codes, axis=0)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def fingerprints(values: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per binary value."""
    digests = b"".join(map(xxh3_128_digest, values.to_numpy(zero_copy_only=False)))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine ordered pairs of hashes. The xorshift avoids a polynomial hash, which collides on some texts."""
    mixed = left * _GOLDEN_RATIO_64
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed


def reduce_windows(
    values: np.ndarray, window_size: int, combine=joined_hashes
) -> np.ndarray:
    """Reduce each sliding window to one value, by default its hash, by combining pairs of smaller windows."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
