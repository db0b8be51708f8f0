"""Corpus-wide fingerprint checks, implemented as message exchanges between blocks and hash buckets.

A block sends each distinct fingerprint once, so even a hot key adds only one entry per block to its bucket.
Fingerprints are rows of 64-bit hashes: the last four bytes select the bucket, and the leading bytes are sent as keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    to_binary_array,
    byte_lengths,
    distinct_rows,
    min_per_code,
    run_offsets,
)
from tallymark.llm.blocks import sort_by_bucket, unpack_binary_column

MESSAGE_COLUMNS = ("keys", "figures")


class _BlockFingerprints:
    """A block's distinct fingerprints in send order. ``places`` maps each occurrence to its index in ``keys``."""

    def __init__(self, fingerprints: np.ndarray, buckets: int):
        codes, keys = distinct_rows(fingerprints)
        order, self.buckets = sort_by_bucket(keys[:, -1], buckets)
        self.keys = keys[order]
        index_by_code = np.empty_like(order)
        index_by_code[order] = np.arange(len(order))
        self.places = index_by_code[codes]

    def parcels(self, key_bytes: int, values: np.ndarray) -> dict:
        offsets = run_offsets(self.buckets)
        return {
            "bucket": self.buckets[offsets[:-1]],
            "keys": to_binary_array(self.keys.view(np.uint8)[:, :key_bytes], offsets),
            "figures": to_binary_array(values, offsets),
        }


@dataclass(frozen=True)
class FrequencyCheck:
    """Checks whether a fingerprint's occurrence count reaches each of ``thresholds``.

    Only the first ``key_bytes`` bytes are compared within a bucket, so false positives are possible but false
    negatives are not.
    """

    buckets: int
    key_bytes: int
    thresholds: tuple[int, ...] = (2,)

    def send(self, fingerprints: np.ndarray) -> dict:
        block = _BlockFingerprints(fingerprints, self.buckets)
        return block.parcels(
            self.key_bytes, np.bincount(block.places).astype(np.uint32)
        )

    def judge(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        codes, _ = distinct_rows(
            unpack_binary_column(messages["keys"], np.uint8).reshape(-1, self.key_bytes)
        )
        totals = np.bincount(
            codes, unpack_binary_column(messages["figures"], np.uint32)
        )[codes]
        flags = totals[:, None] >= np.array(self.thresholds)
        return flags.reshape(-1), byte_lengths(
            messages["keys"]
        ) // self.key_bytes * len(self.thresholds)

    def read(self, fingerprints: np.ndarray, response: np.ndarray) -> np.ndarray:
        """Return a boolean matrix with one row per threshold and one column per input fingerprint."""
        return response.reshape(-1, len(self.thresholds))[
            _BlockFingerprints(fingerprints, self.buckets).places
        ].T


@dataclass(frozen=True)
class EarlierOccurrenceCheck:
    """Checks whether a 128-bit fingerprint also occurs with a smaller owner id, matching on bucket plus 96 bits."""

    buckets: int
    key_bytes = 12

    def send(self, fingerprints: np.ndarray, owners: np.ndarray) -> dict:
        block = _BlockFingerprints(fingerprints, self.buckets)
        return block.parcels(
            self.key_bytes, min_per_code(block.places, owners, len(block.keys))
        )

    def judge(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        codes, keys = distinct_rows(
            unpack_binary_column(messages["keys"], np.uint8).reshape(-1, self.key_bytes)
        )
        owners = unpack_binary_column(messages["figures"], np.int64)
        return (
            owners > min_per_code(codes, owners, len(keys))[codes],
            byte_lengths(messages["keys"]) // self.key_bytes,
        )

    def read(
        self, fingerprints: np.ndarray, owners: np.ndarray, response: np.ndarray
    ) -> np.ndarray:
        key_indices = _BlockFingerprints(fingerprints, self.buckets).places
        return response[key_indices] | (
            owners > min_per_code(key_indices, owners, len(response))[key_indices]
        )
