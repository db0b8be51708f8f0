"""Brute-force reference implementations of algorithms that can't be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import count

LINE = "payment_batch_line_id"
RECEIPT = "receipt_line_id"


def find_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def match_mutual_best_iteratively(candidates: list[dict]) -> list[dict]:
    """Select mutual best matches, drop candidates involving matched records, and repeat until none remain."""

    def get_best_candidates(group_key: str, tiebreak_key: str) -> dict:
        def rank(row: dict) -> tuple:
            return (
                row["match_priority"],
                abs(row["receipt_date"] - row["payment_batch_date"]),
                row[tiebreak_key],
            )

        return {
            row[group_key]: row for row in sorted(candidates, key=rank, reverse=True)
        }

    matches = []
    for match_round in count(1):
        best_by_receipt = get_best_candidates(RECEIPT, LINE)
        mutual = [
            row
            for row in get_best_candidates(LINE, RECEIPT).values()
            if best_by_receipt[row[RECEIPT]] is row
        ]
        if not mutual:
            return matches
        matches += [{**row, "match_round": match_round} for row in mutual]
        line_ids, receipt_ids = {row[LINE] for row in mutual}, {
            row[RECEIPT] for row in mutual
        }
        candidates = [
            row
            for row in candidates
            if row[LINE] not in line_ids and row[RECEIPT] not in receipt_ids
        ]
