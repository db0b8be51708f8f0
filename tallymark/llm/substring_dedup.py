"""Word-level substring deduplication across documents, using level-wise window doubling.

A window can repeat only if all its sub-windows do, so the first level counts all short windows in the corpus. Only
repeated windows are doubled in length and counted again, until the target length is reached or no candidates remain.
The lower levels are only prefilters, so a 3-byte hash per window is enough; the final level compares 96-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymark.llm import census
from tallymark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_part_indices,
    concat_ranges,
)
from tallymark.llm.blocks import BLOCK_BYTES, Block, Blocks
from tallymark.llm.spans import SPANS_TYPE, CoveredSpans
from tallymark.llm.words import Words, reduce_windows
from tallymark.operators.staging import stage

_RESULT_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": SPANS_TYPE,
    "kept_text": "string",
}


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    first_level: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. Each row is returned with
    ``n_words``, ``n_removed``, ``removed_spans`` (word positions) and ``kept_text`` (words joined by one space),
    replacing any columns with those names. ``first_level`` and ``block_bytes`` affect performance only.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Empty input yields empty output.
    """
    if min(window, first_level) < 1:
        raise ValueError("A window has at least one word.")
    blocks = Blocks.of(docs.drop(*_RESULT_TYPES), block_bytes)
    prefilter = census.FrequencyCheck(blocks.buckets, key_bytes=3)
    final_check = census.EarlierOccurrenceCheck(blocks.buckets)
    processor = _LevelProcessor(
        doubling_lengths(first_level, window), prefilter, final_check
    )

    responses = []
    for length in processor.lengths:
        reducer = final_check.judge if length == window else prefilter.judge
        response = stage(
            blocks.exchange(responses, processor.send, reducer, census.MESSAGE_COLUMNS),
            f"repeats-of-{length}-words",
        )
        if response.isEmpty():
            responses = []
            break
        responses.append(response)
    return blocks.with_results(
        responses, processor.remove, ", ".join(map(" ".join, _RESULT_TYPES.items()))
    )


def doubling_lengths(initial: int, maximum: int) -> list[int]:
    """Return window lengths that double from ``initial``, with the last capped at ``maximum``."""
    return (
        [maximum]
        if initial >= maximum
        else [initial, *doubling_lengths(2 * initial, maximum)]
    )


@dataclass(frozen=True)
class _LevelProcessor:
    """Per-block processing for each level. The number of responses a block has received determines its level."""

    lengths: list[int]
    sieve: census.FrequencyCheck
    verdict: census.EarlierOccurrenceCheck

    def send(self, block: Block) -> dict:
        words = Words.of(block.texts)
        level = len(block.answers)
        starts, fingerprints = self._candidates(block, words, level)
        if level < len(self.lengths) - 1:
            return self.sieve.send(fingerprints)
        return self.verdict.send(
            fingerprints, block.ids[find_part_indices(starts, words.offsets)]
        )

    def remove(self, block: Block) -> dict:
        words = Words.of(block.texts)
        starts = np.empty(0, np.int64)
        if block.answers:
            starts, fingerprints = self._candidates(block, words, len(self.lengths) - 1)
            doc_ids = block.ids[find_part_indices(starts, words.offsets)]
            starts = starts[self.verdict.read(fingerprints, doc_ids, block.answers[-1])]
        removed = CoveredSpans(starts, self.lengths[-1], words.offsets)
        kept_words = to_list_array(
            words.values.filter(removed.uncovered()),
            lengths_to_offsets(words.counts - removed.sizes()),
        )
        return {
            "n_words": words.counts,
            "n_removed": removed.sizes(),
            "removed_spans": removed.spans(),
            "kept_text": pc.binary_join(
                kept_words, pa.scalar(b" ", pa.large_binary())
            ).view(pa.large_string()),
        }

    def _candidates(
        self, block: Block, words: Words, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and fingerprints of the windows that passed all levels below ``level``."""
        hashes = words.fingerprints()
        short_hashes = np.ascontiguousarray(hashes[:, :1])
        starts = concat_ranges(
            words.offsets[:-1], block.window_counts(words.counts, self.lengths[0])
        )
        for length, next_length, response in zip(
            self.lengths[:level], self.lengths[1:], block.answers
        ):
            (is_repeated,) = self.sieve.read(
                reduce_windows(short_hashes, length)[starts], response
            )
            starts = _filter_extendable_starts(
                starts[is_repeated], next_length - length, next_length, words.offsets
            )
        is_last = level == len(self.lengths) - 1
        return starts, reduce_windows(
            hashes if is_last else short_hashes, self.lengths[level]
        ).take(starts, axis=0)


def _filter_extendable_starts(
    starts: np.ndarray, extension: int, length: int, doc_offsets: np.ndarray
) -> np.ndarray:
    """Keep starts that are followed by ``extension`` consecutive starts and have ``length`` words left in the text."""
    starts = starts[:-extension][starts[extension:] - starts[:-extension] == extension]
    return starts[
        starts + length <= doc_offsets[find_part_indices(starts, doc_offsets) + 1]
    ]
