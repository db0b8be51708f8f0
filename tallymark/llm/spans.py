"""Interval merging for overlapping windows in concatenated documents."""

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_part_indices,
    to_struct_array,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


class CoveredSpans:
    """The merged spans covered by windows of ``length`` items at ``starts``, which must be in ascending order.

    ``doc_offsets`` gives the document boundaries. Windows must not cross a boundary, and spans never merge across one.
    """

    def __init__(self, starts: np.ndarray, length: int, doc_offsets: np.ndarray):
        doc_indices = find_part_indices(starts, doc_offsets)
        is_span_boundary = np.ones(len(starts) + 1, bool)
        is_span_boundary[1:-1] = (np.diff(starts) > length) | (np.diff(doc_indices) > 0)
        self._bounds = doc_offsets
        self._starts = starts[is_span_boundary[:-1]]
        self._ends = starts[is_span_boundary[1:]] + length
        self._documents = doc_indices[is_span_boundary[:-1]]

    def shrink_to(self, is_boundary: np.ndarray) -> None:
        """Trim both ends of each span to the nearest valid boundary, and drop spans that become empty."""
        while (
            is_unaligned := ~is_boundary[self._starts] & (self._starts < self._ends)
        ).any():
            self._starts = self._starts + is_unaligned
        while (
            is_unaligned := ~is_boundary[self._ends] & (self._starts < self._ends)
        ).any():
            self._ends = self._ends - is_unaligned
        non_empty = self._starts < self._ends
        self._starts, self._ends, self._documents = (
            self._starts[non_empty],
            self._ends[non_empty],
            self._documents[non_empty],
        )

    def spans(self) -> pa.Array:
        """Return each document's spans relative to the start of that document. End positions are exclusive."""
        doc_starts = self._bounds[self._documents]
        return to_list_array(
            to_struct_array(
                start=self._starts - doc_starts, end=self._ends - doc_starts
            ),
            self._offsets,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of covered items in each document."""
        return np.diff(lengths_to_offsets(self._ends - self._starts)[self._offsets])

    def uncovered(self) -> np.ndarray:
        """Return a mask of the items not covered by any span."""
        edges = np.concatenate(
            (
                [0],
                np.column_stack((self._starts, self._ends)).reshape(-1),
                self._bounds[-1:],
            )
        )
        return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))

    @property
    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self._documents, np.arange(len(self._bounds)))
