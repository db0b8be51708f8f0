"""Exact inner-product search in one shard, with block-max pruning (Mallia, Suel and Tonellotto, 2024)."""

import numpy as np

from tallymark.llm.arrays import INT64_MAX

# Sentinel below every valid score, since scores are clamped to [-INT64_MAX, INT64_MAX].
NO_SCORE = -INT64_MAX - 1


class BlockIndex:
    """Integer vectors sorted by ID and split into blocks, each with a forward index and per-term maxima.

    A term is a (dimension, sign) pair, which keeps query weights non-negative. The weighted sum of a block's maxima
    is then an upper bound on every score in the block.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        positions = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        row_indices = np.argsort(ids).take(positions, mode="clip")
        self._is_padding = positions >= len(ids)
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._maxima = np.hstack(
            (self._forward.max(axis=1), -self._forward.min(axis=1))
        )
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` IDs and scores per query, excluding its own ID. Unfilled slots have ``NO_SCORE``.

        Each query scans blocks by descending upper bound and stops at the first that cannot beat its k-th result.
        """
        dtype = self._exact_type(queries)
        forward_index = self._forward.astype(dtype)
        queries = queries.astype(dtype)
        upper_bounds = _clip_to_int64(
            np.maximum(np.hstack((queries, -queries)), 0) @ self._maxima.astype(dtype).T
        )
        top_ids = np.full((len(queries), k), INT64_MAX)
        top_scores = np.full((len(queries), k), NO_SCORE)

        active_queries = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            blocks = next_blocks[active_queries]
            bound = upper_bounds[active_queries, blocks]
            kth_score = top_scores[active_queries, -1]
            can_improve = (bound > kth_score) | (
                (bound == kth_score)
                & (self._ids[blocks, 0] < top_ids[active_queries, -1])
            )
            active_queries = active_queries[can_improve]
            blocks = blocks[can_improve]
            if not len(active_queries):
                break
            self.blocks_scored += len(blocks)
            scores = _clip_to_int64(
                (forward_index[blocks] @ queries[active_queries, :, None])[:, :, 0]
            )
            scores[
                self._is_padding[blocks]
                | (self._ids[blocks] == query_ids[active_queries, None])
            ] = NO_SCORE

            has_candidate = scores.max(axis=1) >= kth_score[can_improve]
            queries_to_update = active_queries[has_candidate]
            ids = np.hstack(
                (top_ids[queries_to_update], self._ids[blocks[has_candidate]])
            )
            scores = np.hstack((top_scores[queries_to_update], scores[has_candidate]))
            top_indices = np.lexsort((ids, ~scores))[:, :k]
            top_ids[queries_to_update] = np.take_along_axis(ids, top_indices, axis=1)
            top_scores[queries_to_update] = np.take_along_axis(
                scores, top_indices, axis=1
            )
        return top_ids, top_scores

    def _exact_type(self, queries: np.ndarray) -> type:
        """Choose a dtype that keeps scores exact. Doubles are fast and exact below 2**53; otherwise use Python ints."""
        max_abs_score = np.abs(queries).sum(axis=1, dtype=float).max() * float(
            np.abs(self._maxima).max()
        )
        return np.float64 if max_abs_score < 2**52 else object


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, -INT64_MAX, INT64_MAX) if scores.dtype == object else scores
    ).astype(np.int64)
