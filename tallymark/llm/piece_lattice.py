"""SentencePiece segmentation as a Viterbi search in the max-plus semiring.

The nodes are all occurrences of pieces in a text, and an edge connects each to those that start where it ends.
An edge's weight is the score of its target piece, or minus infinity if the two pieces cannot be adjacent. A unigram
vocabulary allows every pair. A BPE vocabulary allows a pair only if encoding its concatenated text yields the same
two pieces, and the unique path made of such pairs is the BPE encoding (Berglund and van der Merwe, 2023).
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from tallymark.llm.automata import NOWHERE, ROOT, trie

# No piece contains this character, so it serves as both the unknown-character placeholder and left padding.
BLANK = "\0"

_LINKS_PER_BATCH = 2**19
# A prime number of slots, each caching the results for its two most recently inserted piece pairs.
_JOINABLE_CACHE_SLOTS = 2_097_143
# The penalty SentencePiece subtracts from the minimum score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """A vocabulary built from ``pieces``, a map of text to (id, score). Unknown characters fall back to ``byte_ids``.

    ``joinable`` is a lookup table of the byte pairs that are adjacent within any piece.
    """

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        self._texts = [*pieces, BLANK]
        self._score_of = {text: score for text, (_, score) in pieces.items()}
        self._follows_merges = is_bpe
        self.longest = max(map(len, self._texts))
        self.unknown = len(pieces)
        self.ids = np.array(
            [*(token_id for token_id, _ in pieces.values()), -1], np.int32
        )
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.array(
            [*self._score_of.values(), min(self._score_of.values()) - _UNKNOWN_PENALTY]
        )
        self.joinable = np.zeros(2**16, bool)
        self.joinable[
            [
                first << 8 | second
                for text in pieces
                for first, second in pairwise(text.encode())
            ]
        ] = True
        self.trie, self.piece_of_state = trie(
            {text: piece for piece, text in enumerate(pieces)}
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right`` may follow the corresponding piece in ``left``."""
        if not self._follows_merges:
            return np.ones(len(left), bool)
        pair_keys = left.astype(np.int64) * len(self._texts) + right
        (newer, older), slots = self._verdicts, pair_keys % _JOINABLE_CACHE_SLOTS
        entries = newer[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = older[slots[misses]]
        misses = misses[entries[misses] >> 1 != pair_keys[misses]]

        new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        new_entries = np.array(
            [key << 1 | self._stays_apart(key) for key in new_keys.tolist()], np.int64
        )
        entries[misses], slots = new_entries[inverse], new_keys % _JOINABLE_CACHE_SLOTS
        older[slots], newer[slots] = newer[slots], new_entries
        return entries & 1 == 1

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Two-way set-associative cache. Each entry packs a pair key with a low bit set if the pair is allowed."""
        return np.full((2, _JOINABLE_CACHE_SLOTS), -1, np.int64)

    def _stays_apart(self, pair_key: int) -> bool:
        first, second = (
            self._texts[piece] for piece in divmod(pair_key, len(self._texts))
        )
        return self._merged(first + second) == [first, second]

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while len(symbols) > 1:
            merge_scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


class Lattice:
    """Segmentation lattices for a batch of chunks, processed together.

    Each text has ``lead`` characters of left context, a chunk of at most ``width`` characters, and right context. A
    boundary's state is the piece covering the preceding character; adjacent chunks index these states identically.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        texts: pa.Array,
        lead: int,
        width: int | None = None,
    ):
        self._vocabulary = vocabulary
        self._characters, offsets = to_code_points(texts)
        char_to_chunk = np.repeat(np.arange(len(texts)), np.diff(offsets))
        chunk_starts = offsets[:-1] + lead
        chunk_ends = (
            offsets[1:]
            if width is None
            else np.minimum(chunk_starts + width, offsets[1:])
        )

        starts, ends, pieces = self._occurrences(
            concat_ranges(offsets[:-1], chunk_ends - offsets[:-1]),
            offsets[1:][char_to_chunk],
        )
        reaches_chunk = ends >= chunk_starts[char_to_chunk[starts]]
        self._starts = starts[reaches_chunk]
        ends = ends[reaches_chunk]
        self._pieces = pieces[reaches_chunk]
        chunk_indices = char_to_chunk[self._starts]
        depths = self._starts - chunk_starts[chunk_indices]
        is_exit = ends >= chunk_ends[chunk_indices]
        self._node_offsets = np.searchsorted(self._starts, offsets)
        self._entries = np.flatnonzero(depths < 0)
        self._exits = np.flatnonzero(is_exit)
        self._entry_offsets = np.searchsorted(self._entries, self._node_offsets)
        self._exit_offsets = np.searchsorted(self._exits, self._node_offsets)

        sources, targets = self._links(np.flatnonzero(~is_exit), ends)
        order = np.argsort(
            depths[targets].astype(np.min_scalar_type(max(depths.max(), 0))),
            kind="stable",
        )
        self._sources = sources[order]
        self._targets = targets[order]
        self._weights = vocabulary.scores[self._pieces[self._targets]]
        self._steps = [
            slice(*step)
            for step in pairwise(run_offsets(depths[self._targets]).tolist())
        ]

    def transfer_matrices(self) -> list[np.ndarray]:
        """Return one matrix per chunk with the best path weight from each entry state to each exit state."""
        heights = np.diff(self._entry_offsets)
        start_nodes = (
            self._entries[self._entry_offsets[:-1][heights > state] + state]
            for state in range(heights.max())
        )
        weights = np.array(
            [self._best_weights(nodes)[self._exits] for nodes in start_nodes]
        )
        return [
            weights[:height, start:end]
            for height, (start, end) in zip(heights, pairwise(self._exit_offsets))
        ]

    def backtrace(
        self, entry_states: np.ndarray | int = 0, exit_states: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for each chunk's best path between two states, defaulting to the best exit."""
        best_weights = self._best_weights(
            self._entries[self._entry_offsets[:-1] + entry_states]
        )
        if exit_states is None:
            weights = best_weights[self._exits]
            max_weights = np.repeat(
                np.maximum.reduceat(weights, self._exit_offsets[:-1]),
                np.diff(self._exit_offsets),
            )
            best_exits = self._exits[weights == max_weights]
            nodes = best_exits[np.searchsorted(best_exits, self._node_offsets[:-1])]
        else:
            nodes = self._exits[self._exit_offsets[:-1] + exit_states]

        is_best_edge = (
            best_weights[self._sources] + self._weights == best_weights[self._targets]
        )
        backpointers = np.full(len(best_weights), -1)
        on_path = np.zeros(len(best_weights), bool)
        backpointers[self._targets[is_best_edge]] = self._sources[is_best_edge]
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = backpointers[nodes]
        return self._ids(np.flatnonzero(on_path))

    def _occurrences(
        self, starts: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece of every match beginning at ``starts``, sorted by start and end."""
        matches, states = [], np.full(len(starts), ROOT)
        for length in range(1, self._vocabulary.longest + 1):
            states = self._vocabulary.trie.step(
                states, self._characters[starts + (length - 1)]
            )
            pieces = self._vocabulary.piece_of_state[states]
            if length == 1:
                pieces[pieces < 0] = self._vocabulary.unknown
            matched = np.flatnonzero(pieces >= 0)
            matches.append((starts[matched], starts[matched] + length, pieces[matched]))
            active = np.flatnonzero(
                (states != NOWHERE) & (starts + length < text_ends[starts])
            )
            starts, states = starts[active], states[active]
        starts, ends, pieces = map(np.concatenate, zip(*matches))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], pieces[order]

    def _links(
        self, nodes: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sources and targets of the allowed outgoing edges of ``nodes``."""
        start_counts = np.bincount(self._starts, minlength=len(self._characters))
        first_targets = lengths_to_offsets(start_counts)[ends[nodes]]
        counts = start_counts[ends[nodes]]
        edges = [(nodes[:0], nodes[:0])]
        for batch in slice_by_size(counts, _LINKS_PER_BATCH):
            sources = np.repeat(nodes[batch], counts[batch])
            targets = concat_ranges(first_targets[batch], counts[batch])
            allowed = np.flatnonzero(
                self._vocabulary.allows(self._pieces[sources], self._pieces[targets])
            )
            edges.append((sources[allowed], targets[allowed]))
        sources, targets = map(np.concatenate, zip(*edges))
        return sources, targets

    def _best_weights(self, start_nodes: np.ndarray) -> np.ndarray:
        best_weights = np.full(len(self._pieces), -np.inf)
        best_weights[start_nodes] = 0
        for step in self._steps:
            np.maximum.at(
                best_weights,
                self._targets[step],
                best_weights[self._sources[step]] + self._weights[step],
            )
        return best_weights

    def _ids(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = self._pieces[nodes] == self._vocabulary.unknown
        unknown_chars = self._characters[self._starts[nodes[is_unknown]]]
        counts = np.ones(len(nodes), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(self._vocabulary.ids[self._pieces[nodes]], counts)
        utf8 = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._vocabulary.byte_ids[np.frombuffer(utf8, np.uint8)]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(nodes, self._node_offsets)],
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring. The operation is associative."""
    return (left[:, :, None] + right).max(axis=1)


def compute_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state before each chunk and after the last, using a tree reduction and a down-sweep."""
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(batched(matrices, 2))
    parent_states = compute_boundary_states([reduce(max_plus, pair) for pair in pairs])
    states = parent_states[:1]
    for pair, (entry_state, exit_state) in zip(pairs, pairwise(parent_states)):
        if len(pair) == 2:
            states.append(int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states
