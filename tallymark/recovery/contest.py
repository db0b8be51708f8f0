"""Mutual best matching for one bounded group of batch lines and receipt lines, run within a single task.

Records are queued by side, match key and day, in ascending id order. Only the head of a queue
can be another record's best candidate, so candidate pairs are never enumerated, and a record is
re-evaluated only when its best candidate may have changed.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple


class QueueEntry(NamedTuple):
    """A record's entry in a queue. ``in_view`` is false if it is too far from the head to be needed yet."""

    id: str
    is_line: bool
    key: str
    match_priority: int
    day: int
    window: int
    in_view: bool
    queue_has_more: bool


@dataclass(eq=False)
class _Queue:
    priority: int
    has_more: bool
    waiting: deque["_Record"] = field(default_factory=deque)
    facing: list[tuple[int, "_Queue"]] = field(default_factory=list)
    told_of_advance: set["_Record"] = field(default_factory=set)
    told_when_empty: set["_Record"] = field(default_factory=set)

    def advance(self) -> set["_Record"]:
        """Pop matched records from the head of the queue and return the records to re-evaluate."""
        if not self.waiting[0].matched:
            return set()
        while self.waiting and self.waiting[0].matched:
            self.waiting.popleft()
        subscribers, self.told_of_advance = self.told_of_advance, set()
        return subscribers | (
            {self.waiting[0]} if self.waiting else self.told_when_empty
        )


@dataclass(eq=False)
class _Record:
    id: str
    is_line: bool
    queues: list[_Queue] = field(default_factory=list)
    matched: bool = False

    def favourite(self) -> _Queue | None:
        """Return the queue whose head is this record's best candidate, or None if there is no candidate."""
        queues_by_rank = {
            (
                candidate_queue.priority,
                day_gap,
                candidate_queue.waiting[0].id,
            ): candidate_queue
            for queue in self.queues
            for day_gap, candidate_queue in queue.facing
            if candidate_queue.waiting
        }
        return queues_by_rank[min(queues_by_rank)] if queues_by_rank else None

    def watch(self, best_queue: _Queue) -> None:
        """Subscribe to ``best_queue``. A record not yet selectable under its rule is notified only when it empties."""
        is_head = any(
            queue.priority == best_queue.priority and queue.waiting[0] is self
            for queue in self.queues
        )
        (best_queue.told_of_advance if is_head else best_queue.told_when_empty).add(
            self
        )


def run_matching_rounds(
    entries: Iterable[QueueEntry],
) -> Iterator[tuple[str, str, int, int]]:
    """Yield (line id, receipt line id, rule priority, round) per match. Each round pairs all mutual best candidates.

    Stops when a round produces no matches or a queue's next head is not ``in_view``.
    """
    pending_records = {queue.waiting[0] for queue in _build_queues(entries)}
    for round_number in count(1):
        pairs = set()
        for record in pending_records:
            if not record.matched and (best_queue := record.favourite()):
                record.watch(best_queue)
                candidate = best_queue.waiting[0]
                if candidate.favourite().waiting[0] is record:
                    line, receipt = (
                        (record, candidate) if record.is_line else (candidate, record)
                    )
                    pairs.add((line, receipt, best_queue.priority))
        for line, receipt, priority in pairs:
            line.matched = receipt.matched = True
            yield line.id, receipt.id, priority, round_number
        affected_queues = {
            queue
            for line, receipt, _ in pairs
            for queue in line.queues + receipt.queues
        }
        pending_records = set().union(*(queue.advance() for queue in affected_queues))
        if not pairs or any(
            queue.has_more and not queue.waiting for queue in affected_queues
        ):
            return


def _build_queues(entries: Iterable[QueueEntry]) -> list[_Queue]:
    records: dict[tuple[str, bool], _Record] = {}
    queue_index: dict[tuple[str, bool], dict[tuple[int, int], _Queue]] = defaultdict(
        dict
    )
    for entry in sorted(entries):
        record = records.setdefault(
            (entry.id, entry.is_line), _Record(entry.id, entry.is_line)
        )
        side_queues = queue_index[entry.key, entry.is_line]
        if (entry.day, entry.window) not in side_queues:
            side_queues[entry.day, entry.window] = _Queue(
                entry.match_priority, entry.queue_has_more
            )
        record.queues.append(side_queues[entry.day, entry.window])
        if entry.in_view:
            record.queues[-1].waiting.append(record)

    for key in [key for key, is_line in queue_index if is_line]:
        for (line_day, window_days), line_queue in queue_index[key, True].items():
            for (receipt_day, _), receipt_queue in queue_index[key, False].items():
                if (day_gap := abs(line_day - receipt_day)) <= window_days:
                    line_queue.facing.append((day_gap, receipt_queue))
                    receipt_queue.facing.append((day_gap, line_queue))
    return [
        queue for side_queues in queue_index.values() for queue in side_queues.values()
    ]
