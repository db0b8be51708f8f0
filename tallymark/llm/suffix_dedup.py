"""Exact substring deduplication across documents using partitioned suffix arrays.

The *anchor* (minimizer) of a window is the minimum hash over its substrings of half the window length. Identical
windows have the same anchor, so suffixes can be partitioned by anchor without missing any match. Adjacent windows
usually share an anchor, so they are shuffled together as one *fragment* of text. The algorithm uses two exchanges:

1. Count the anchors. Suffixes whose anchor occurs only once cannot match anything and are not shuffled.
2. Shuffle the remaining fragments to their anchor's bucket and sort their suffixes. Adjacent suffixes whose common
   prefix spans a full window are occurrences of that window. All except those with the smallest document id are
   flagged as duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallymark.llm import census
from tallymark.llm.arrays import (
    INT64_MAX,
    to_binary_array,
    byte_lengths,
    distinct,
    flatten_bytes,
    min_per_code,
    lengths_to_offsets,
    find_part_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from tallymark.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    sort_by_bucket,
    unpack_binary_column,
)
from tallymark.llm.spans import SPANS_TYPE, CoveredSpans
from tallymark.llm.suffix_array import END_SENTINEL, SuffixArray
from tallymark.llm.words import fingerprints, joined_hashes, reduce_windows
from tallymark.operators.staging import stage

_RESULT_TYPES = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed_spans": SPANS_TYPE,
    "kept_bytes": "binary",
}
_MESSAGE_COLUMNS = ("fragments", "windows", "owners", "shelves")
# Anchors are computed in chunks of this many bytes so that the hashes fit in the CPU cache.
_STRETCH = 2**15
_SUFFIXES_PER_ARRAY = 2**17


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are treated as UTF-8, and windows are matched against the original input. Every row is returned with
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs) and ``kept_bytes``, replacing columns of the same
    name. With ``whole_characters``, partially covered characters are kept so that ``kept_bytes`` is valid UTF-8.

    To mitigate skew, once an anchor reaches ``hot_anchor`` occurrences its windows are distributed across all buckets
    by window hash. Like ``block_bytes``, this affects performance but not the result.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Empty input produces empty output.
    """
    if not 2 <= window <= 500:
        raise ValueError("A window has 2 to 500 bytes.")
    blocks = Blocks.of(docs.drop(*_RESULT_TYPES), block_bytes)
    anchor_check = census.FrequencyCheck(
        blocks.buckets, key_bytes=4, thresholds=(2, hot_anchor)
    )
    search = _DuplicateSearch(window, whole_characters, anchor_check)
    anchor_flags = stage(
        blocks.exchange(
            [], search.send_anchors, anchor_check.judge, census.MESSAGE_COLUMNS
        ),
        "repeated-anchors",
    )
    duplicate_flags = stage(
        blocks.exchange(
            [anchor_flags], search.send_fragments, search.judge, _MESSAGE_COLUMNS
        ),
        "late-windows",
    )
    return blocks.with_results(
        [anchor_flags, duplicate_flags],
        search.remove,
        ", ".join(map(" ".join, _RESULT_TYPES.items())),
    )


@dataclass(frozen=True)
class _Fragments:
    """Text fragments, each with a window count, an owner (the smallest id containing it) and a partitioning hash.

    Duplicate flags are per window and indicate whether the window also occurs under a smaller id than the owner.
    Methods that rearrange fragments also return a function that maps the flags back to the original layout.
    """

    texts: pa.Array
    windows: np.ndarray
    owners: np.ndarray
    routes: np.ndarray

    def merged(self) -> tuple["_Fragments", Callable[[np.ndarray], np.ndarray]]:
        codes, texts = distinct(self.texts)
        representatives = np.empty(len(texts), np.int64)
        representatives[codes] = np.arange(len(codes))
        owners = min_per_code(codes, self.owners, len(texts))
        merged = _Fragments(
            texts, self.windows[representatives], owners, self.routes[representatives]
        )
        is_duplicate = self.owners > owners[codes]
        return merged, lambda flags: flags[merged.window_numbers(codes)] | np.repeat(
            is_duplicate, self.windows
        )

    def reordered(
        self, order: np.ndarray
    ) -> tuple["_Fragments", Callable[[np.ndarray], np.ndarray]]:
        reordered = self.take(order)
        return (
            reordered,
            lambda flags: flags[reordered.window_numbers(np.argsort(order))],
        )

    def split(self, mask: np.ndarray, window: int) -> "_Fragments":
        """Split fragments selected by ``mask`` into single windows, each with its own hash. Preserves window order."""
        if not mask.any():
            return self
        data, offsets = flatten_bytes(self.texts)
        split_counts = np.where(mask, self.windows, 1)
        window_counts = np.repeat(self.windows // split_counts, split_counts)
        is_split = np.repeat(mask, split_counts)
        texts = _extract_fragments(
            data, concat_ranges(offsets[:-1], split_counts), window_counts + window - 1
        )
        partition_hashes = np.repeat(self.routes, split_counts)
        partition_hashes[is_split] = fingerprints(texts.filter(is_split))[:, 0]
        return _Fragments(
            texts, window_counts, np.repeat(self.owners, split_counts), partition_hashes
        )

    def take(self, indices: np.ndarray) -> "_Fragments":
        return _Fragments(
            self.texts.take(indices),
            self.windows[indices],
            self.owners[indices],
            self.routes[indices],
        )

    def window_numbers(self, indices: np.ndarray) -> np.ndarray:
        return concat_ranges(
            lengths_to_offsets(self.windows)[indices], self.windows[indices]
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Block-side and bucket-side callbacks for the two exchanges."""

    window: int
    whole_characters: bool
    anchors: census.FrequencyCheck

    def send_anchors(self, block: Block) -> dict:
        _, _, anchors = self._runs(block)
        return self.anchors.send(anchors[:, None])

    def send_fragments(self, block: Block) -> dict:
        fragments, buckets, _ = self._outgoing(block)
        bucket_offsets = run_offsets(buckets)
        data, offsets = flatten_bytes(fragments.texts)
        return {
            "bucket": buckets[bucket_offsets[:-1]],
            "fragments": to_binary_array(data, offsets[bucket_offsets]),
            "windows": to_binary_array(
                fragments.windows.astype(np.uint8), bucket_offsets
            ),
            "owners": to_binary_array(fragments.owners, bucket_offsets),
            "shelves": to_binary_array(
                (fragments.routes >> np.uint64(24)).astype(np.uint8), bucket_offsets
            ),
        }

    def judge(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Flag the duplicate windows in a bucket.

        Identical windows share a sub-bucket (``shelves``), so each suffix array only needs a few sub-buckets.
        """
        window_counts = unpack_binary_column(messages["windows"], np.uint8).astype(
            np.int64
        )
        texts = to_binary_array(
            unpack_binary_column(messages["fragments"], np.uint8),
            lengths_to_offsets(window_counts + self.window - 1),
        )
        owners = unpack_binary_column(messages["owners"], np.int64)
        sub_buckets = unpack_binary_column(messages["shelves"], np.uint8)
        fragments, undo_merge = _Fragments(
            texts, window_counts, owners, sub_buckets
        ).merged()

        flags = np.zeros(fragments.windows.sum(), bool)
        for chunk in slice_by_size(
            np.bincount(fragments.routes, fragments.windows).astype(np.int64),
            _SUFFIXES_PER_ARRAY,
        ):
            indices = np.flatnonzero(
                (fragments.routes >= chunk.start) & (fragments.routes < chunk.stop)
            )
            if len(indices):
                flags[fragments.window_numbers(indices)] = self._late_windows(
                    fragments.take(indices)
                )
        return undo_merge(flags), np.diff(
            lengths_to_offsets(window_counts)[
                lengths_to_offsets(byte_lengths(messages["windows"]))
            ]
        )

    def remove(self, block: Block) -> dict:
        data, doc_offsets = flatten_bytes(block.texts)
        _, _, get_flagged_starts = self._outgoing(block)
        covered = CoveredSpans(
            get_flagged_starts(block.answers[1]), self.window, doc_offsets
        )
        if self.whole_characters:
            covered.shrink_to(np.append(data & 0xC0 != 0x80, True))
        doc_lengths = np.diff(doc_offsets)
        return {
            "n_bytes": doc_lengths,
            "n_removed": covered.sizes(),
            "removed_spans": covered.spans(),
            "kept_bytes": to_binary_array(
                data[covered.uncovered()],
                lengths_to_offsets(doc_lengths - covered.sizes()),
            ),
        }

    def _late_windows(self, fragments: _Fragments) -> np.ndarray:
        suffix_array = SuffixArray(
            flatten_bytes(fragments.texts)[0],
            fragments.windows + self.window - 1,
            fragments.windows,
        )
        is_window = suffix_array.starts < fragments.windows[suffix_array.strings]
        doc_ids = np.where(is_window, fragments.owners[suffix_array.strings], INT64_MAX)
        is_group_start = suffix_array.common_prefixes() < self.window
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        is_duplicate = is_window & (doc_ids > min_doc_ids)
        flags = np.zeros(fragments.windows.sum(), bool)
        flags[
            lengths_to_offsets(fragments.windows)[suffix_array.strings[is_duplicate]]
            + suffix_array.starts[is_duplicate]
        ] = True
        return flags

    def _outgoing(
        self, block: Block
    ) -> tuple[_Fragments, np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return a block's distinct fragments in bucket order, their buckets, and a flags-to-positions function."""
        data, doc_offsets = flatten_bytes(block.texts)
        starts, window_counts, anchors = self._runs(block)
        is_repeated, is_hot = self.anchors.read(anchors[:, None], block.answers[0])
        starts, window_counts = starts[is_repeated], window_counts[is_repeated]
        texts = _extract_fragments(data, starts, window_counts + self.window - 1)
        merged, undo_merge = _Fragments(
            texts,
            window_counts,
            block.ids[find_part_indices(starts, doc_offsets)],
            anchors[is_repeated],
        ).merged()
        rebalanced, undo_rebalance = merged.split(
            np.isin(merged.routes, anchors[is_hot]), self.window
        ).merged()
        order, buckets = sort_by_bucket(rebalanced.routes, self.anchors.buckets)
        outgoing, undo_sort = rebalanced.reordered(order)
        return (
            outgoing,
            buckets,
            lambda flags: concat_ranges(starts, window_counts)[
                undo_merge(undo_rebalance(undo_sort(flags)))
            ],
        )

    def _runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each run of consecutive windows sharing an anchor."""
        data, doc_offsets = flatten_bytes(block.texts)
        doc_lengths = np.diff(doc_offsets)
        windows_per_doc = block.window_counts(doc_lengths, self.window)
        is_start = np.repeat(
            np.tile([True, False], len(doc_lengths)),
            np.column_stack((windows_per_doc, doc_lengths - windows_per_doc)).reshape(
                -1
            ),
        )
        anchor_bytes = self.window // 2
        max_run_length = self.window - anchor_bytes + 1

        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for chunk_start in range(0, len(data) - self.window + 1, _STRETCH):
            hashes = reduce_windows(
                data[chunk_start : chunk_start + _STRETCH + self.window - 1].astype(
                    np.uint64
                ),
                anchor_bytes,
            )
            min_hashes = reduce_windows(hashes, max_run_length, np.minimum) | np.uint64(
                1
            )
            min_hashes *= is_start[chunk_start : chunk_start + len(min_hashes)]
            offsets = run_offsets(min_hashes)
            is_valid = min_hashes[offsets[:-1]] != 0
            runs.append(
                (
                    offsets[:-1][is_valid] + chunk_start,
                    np.diff(offsets)[is_valid],
                    min_hashes[offsets[:-1][is_valid]],
                )
            )
        starts, window_counts, min_hashes = map(np.concatenate, zip(*runs))

        # Split runs longer than max_run_length, which only occur in periodic text.
        split_counts = -(-window_counts // max_run_length)
        split_offsets = concat_ranges(0, split_counts) * max_run_length
        window_counts = np.minimum(
            np.repeat(window_counts, split_counts) - split_offsets, max_run_length
        )
        return (
            np.repeat(starts, split_counts) + split_offsets,
            window_counts,
            np.repeat(joined_hashes(min_hashes, np.uint64(0)), split_counts),
        )


def _extract_fragments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` as a binary array."""
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(
        np.append(data, np.full(width, END_SENTINEL, np.uint8)), width
    )[starts]
    return to_binary_array(
        rows[np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]],
        lengths_to_offsets(lengths),
    )
