"""Word shingling, MinHash signatures, and pairwise document comparison within a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tallymark.llm.words import Words, joined_hashes, reduce_windows

# Hash shingles in batches small enough to stay in the CPU cache across all hash functions.
_SHINGLES_PER_BATCH = 2**15
# Prune a pair only if its signature match count is more than this many standard deviations below the expected value.
_STANDARD_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased. Two
    documents match if their Jaccard similarity is at least ``percent`` percent. With the default bands, the false
    negative rate at exactly 80% similarity is 6 in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the similarity above 0 and at most 100 percent."
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and their offsets.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        data, text_offsets = flatten_bytes(texts)
        words = Words.of(
            to_binary_array(
                np.frombuffer(data.tobytes().lower(), np.uint8), text_offsets
            )
        )
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        padded_offsets = lengths_to_offsets(padded_lengths)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.fingerprints()[
            :, 0
        ]
        counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        shingles = reduce_windows(padded, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ]

        offsets = lengths_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-shift hashing. Empty sets get all zeros."""
        multipliers = np.random.PCG64(self.seed).random_raw(
            self.bands * self.band_size
        ) | np.uint64(1)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
        for batch in slice_by_size(np.diff(offsets)[non_empty], _SHINGLES_PER_BATCH):
            indices = non_empty[batch]
            values = shingles[offsets[indices[0]] : offsets[indices[-1] + 1]]
            starts = offsets[indices] - offsets[indices[0]]
            min_hashes[indices] = np.array(
                [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
            ).T
        return (min_hashes >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing the index and values of each band."""
        values = signatures.astype(np.uint64).reshape(
            len(signatures), self.bands, self.band_size
        )
        band_indices = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), values.shape[:2]
        )
        return reduce(joined_hashes, np.moveaxis(values, 2, 0), band_indices).view(
            np.int64
        )

    def links(
        self,
        labels: np.ndarray,
        shingle_sets: list[np.ndarray],
        signatures: np.ndarray,
        n_probes: int,
    ) -> Iterator[tuple[int, int]]:
        """Compare each of the first ``n_probes`` documents with all later ones, and yield the label pairs to merge.

        Documents already in the same component are skipped, so there are fewer edges than documents.
        """
        threshold = self.percent / 100
        n_hashes = signatures.shape[1]
        min_matches = n_hashes * threshold - _STANDARD_DEVIATIONS * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        sizes, labels = (
            np.array([len(shingles) for shingles in shingle_sets]),
            labels.copy(),
        )
        for probe in range(n_probes):
            candidates = (
                probe + 1 + np.flatnonzero(labels[probe + 1 :] != labels[probe])
            )
            smaller = np.minimum(sizes[candidates], sizes[probe])
            larger = np.maximum(sizes[candidates], sizes[probe])
            candidates = candidates[100 * smaller >= self.percent * larger]
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1) >= min_matches
            ]
            if len(candidates):
                n_shared = _count_shared_shingles(
                    shingle_sets[probe], [shingle_sets[index] for index in candidates]
                )
                is_similar = 100 * n_shared >= self.percent * (
                    sizes[probe] + sizes[candidates] - n_shared
                )
                matched_labels = np.unique(labels[candidates[is_similar]])
                yield from (
                    (int(labels[probe]), label) for label in matched_labels.tolist()
                )
                labels[np.isin(labels, matched_labels)] = labels[probe]


def _count_shared_shingles(
    probe_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidate_sets)
    is_shared = (
        probe_set.take(np.searchsorted(probe_set, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return np.add.reduceat(
        is_shared,
        lengths_to_offsets([len(shingles) for shingles in candidate_sets])[:-1],
        dtype=np.int64,
    )
