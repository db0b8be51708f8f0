"""A generalised suffix array over short byte strings, built with the two-stage sort of Itoh and Tanaka (1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymark.llm.arrays import lengths_to_offsets, concat_ranges

# String terminator: this byte never occurs in UTF-8 and sorts after every byte that does.
END_SENTINEL = 0xFF


class SuffixArray:
    """The first ``wanted[i]`` suffixes of each string ``i`` in sorted order, with ties broken by string index.

    Only S-type suffixes (smaller than their successors) are sorted by comparison. Each L-type suffix's position is
    induced from its successor's, so a few suffixes beyond those requested may be included.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, wanted: np.ndarray):
        width = int(lengths.max())
        padded = np.full((len(lengths), 2 * width), END_SENTINEL, np.uint8)
        padded[np.arange(2 * width) < lengths[:, None]] = data
        self._text = padded.reshape(-1)
        self._suffixes = sliding_window_view(self._text, width)

        is_s_type, is_l_type = _classify_suffixes(padded, wanted)
        s_suffixes = np.flatnonzero(is_s_type)
        s_suffixes = s_suffixes[
            np.argsort(
                self._suffixes[s_suffixes].view(f"S{width}").reshape(-1), kind="stable"
            )
        ]
        self._order = self._induced(s_suffixes, is_l_type)
        self.strings, self.starts = np.divmod(self._order, 2 * width)

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix and the previous one, excluding terminators."""
        suffixes = self._suffixes[self._order]
        ends_prefix = np.ones((len(suffixes), suffixes.shape[1] + 1), bool)
        ends_prefix[1:, :-1] = (suffixes[1:] != suffixes[:-1]) | (
            suffixes[1:] == END_SENTINEL
        )
        return ends_prefix.argmax(axis=1)

    def _induced(self, s_suffixes: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Place sorted S-type suffixes at the tails of their first-byte buckets, then induce L-types in one scan."""
        l_counts = np.bincount(self._text[is_l_type], minlength=256)
        s_counts = np.bincount(self._text[s_suffixes], minlength=256)
        bucket_offsets = lengths_to_offsets(l_counts + s_counts)
        order = np.empty(bucket_offsets[-1], np.int64)
        order[concat_ranges(bucket_offsets[:-1] + l_counts, s_counts)] = s_suffixes
        write_offsets = bucket_offsets[:-1].copy()

        def place_predecessors(suffixes: np.ndarray) -> None:
            predecessors = suffixes[is_l_type[suffixes - 1]] - 1
            if len(predecessors):
                first_bytes = self._text[predecessors]
                counts = np.bincount(first_bytes, minlength=256)
                order[concat_ranges(write_offsets, counts)] = predecessors[
                    np.argsort(first_bytes, kind="stable")
                ]
                write_offsets[:] += counts

        for byte in np.flatnonzero(np.diff(bucket_offsets)):
            position = bucket_offsets[byte]
            # A run of identical bytes appends to the bucket currently being scanned.
            while position < (stop := write_offsets[byte]):
                place_predecessors(order[position:stop])
                position = stop
            place_predecessors(order[position : bucket_offsets[byte + 1]])
        return order


def _classify_suffixes(
    padded: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat masks of the S-type and L-type suffixes included in the sort."""
    columns = np.ascontiguousarray(padded.T)
    width = len(columns) // 2
    is_l_type = np.zeros(columns.shape, bool)
    for i in reversed(range(width)):
        is_l_type[i] = (columns[i] > columns[i + 1]) | (
            (columns[i] == columns[i + 1]) & is_l_type[i + 1]
        )
    is_included = np.zeros(columns.shape, bool)
    for i in range(width):
        is_included[i] = (i < wanted) | (is_included[i - 1] & is_l_type[i - 1])
    return (is_included & ~is_l_type).T.reshape(-1), (
        is_included & is_l_type
    ).T.reshape(-1)
