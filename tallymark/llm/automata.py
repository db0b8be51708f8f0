"""Character-level automata with transitions vectorised across many texts."""

from functools import cached_property

import numpy as np
import pandas as pd

ROOT, NOWHERE = 0, -1

_CODE_POINT_BITS = 21
# Fibonacci hashing multiplier. It spreads keys across the hash table and, being odd, keeps them distinct.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TransitionTable:
    """Automaton transitions, built from a per-state mapping of code point to target state."""

    def __init__(self, edges: list[dict[int, int]]):
        states = np.repeat(np.arange(len(edges)), [len(outgoing) for outgoing in edges])
        self._keys = _keys(
            states,
            np.array(
                [code_point for outgoing in edges for code_point in outgoing], np.int64
            ),
        )
        self._targets = np.array(
            [*(target for outgoing in edges for target in outgoing.values()), NOWHERE],
            np.int32,
        )

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each state by its code point. Missing transitions lead to the dead state, ``NOWHERE``."""
        return self._targets[self._table.get_indexer(_keys(states, code_points))]

    @cached_property
    def _table(self) -> pd.Index:
        return pd.Index(self._keys)


def build_suffix_automaton(text: str) -> TransitionTable:
    """Build the minimal suffix automaton, whose paths are exactly the substrings of ``text`` (Blumer et al., 1985)."""
    edges = [{}]
    suffix_links = [NOWHERE]
    lengths = [0]
    last = ROOT

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for code_point in map(ord, text):
        state = last
        last = add_state({}, ROOT, lengths[last] + 1)
        while state != NOWHERE and code_point not in edges[state]:
            edges[state][code_point] = last
            state = suffix_links[state]
        if state == NOWHERE:
            continue
        suffix_links[last] = target = edges[state][code_point]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            while state != NOWHERE and edges[state][code_point] == target:
                edges[state][code_point] = clone
                state = suffix_links[state]
    return TransitionTable(edges)


def trie(values: dict[str, int]) -> tuple[TransitionTable, np.ndarray]:
    """Return a trie of the keys and the value at each state. Non-terminal states and ``NOWHERE`` map to -1."""
    edges, terminal_values = [{}], {}
    for key, value in values.items():
        state = ROOT
        for code_point in map(ord, key):
            state = edges[state].setdefault(code_point, len(edges))
            if state == len(edges):
                edges.append({})
        terminal_values[state] = value
    return TransitionTable(edges), np.array(
        [terminal_values.get(state, -1) for state in range(len(edges) + 1)], np.int32
    )


def _keys(states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (states.astype(np.int64) << _CODE_POINT_BITS | code_points).view(
        np.uint64
    ) * _HASH_MULTIPLIER
