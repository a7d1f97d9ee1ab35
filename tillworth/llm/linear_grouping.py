"""Build a bin packing plan from a length histogram (Fernandez de la Vega and Lueker's scheme).

1. Sort the large lengths, split them into groups of equal cardinality, and round each up to its
   group's maximum.
2. Pack the few rounded sizes by solving the configuration linear program (LP).
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Place the small lengths, and any left over from rounding the LP solution, by best fit.

Identical sequences are handled as one batch with a count, so time and memory depend on the capacity
and not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tillworth.llm.arrays import offsets_of
from tillworth.llm.configurations import solve_configuration_lp


class _Batch(NamedTuple):
    """``count`` sequences that each hold the same runs of (length, repeats)."""

    count: int
    room: int
    runs: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, repeats: int = 1) -> "_Batch":
        return _Batch(
            count, self.room - length * repeats, (*self.runs, (length, repeats))
        )


class PackingPlan(NamedTuple):
    """Runs of pieces, longest first. A run fills ``repeats`` slots in consecutive sequences."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    repeats: np.ndarray

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence and offset, given its 0-based rank by descending length."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        seq_in_run, slot = np.divmod(ranks - self.first_rank[run], self.repeats[run])
        return (
            self.first_sequence[run] + seq_in_run,
            self.offset[run] + slot * self.length[run],
        )


def plan_packing(histogram: np.ndarray, groups: int, small_share: float) -> PackingPlan:
    """Plan how to pack ``histogram[n]`` pieces of each length n; the last index is the capacity."""
    capacity = len(histogram) - 1
    pending = histogram.astype(np.int64)
    large_lengths = [
        n for n in range(capacity - 1, int(small_share * capacity), -1) if pending[n]
    ]
    batches = []
    if large_lengths:
        classes = _round_up_lengths(large_lengths, pending, groups)
        batches = list(_fill_configurations(classes, capacity))
    for batch in batches:
        for length, repeats in batch.runs:
            pending[length] -= batch.count * repeats
    return _build_plan(_best_fit_decreasing(batches, pending, capacity))


def _round_up_lengths(
    lengths: list[int], histogram: np.ndarray, groups: int
) -> dict[int, deque]:
    """Map each rounded size to the [length, count] runs it represents, longest first."""
    cardinality = -(-int(histogram[lengths].sum()) // groups)
    classes, rounded_size, free_slots = {}, 0, 0
    for length in lengths:
        remaining = int(histogram[length])
        while remaining:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            count = min(remaining, free_slots)
            classes.setdefault(rounded_size, deque()).append([length, count])
            remaining = remaining - count
            free_slots = free_slots - count
    return classes


def _fill_configurations(classes: dict[int, deque], capacity: int) -> Iterator[_Batch]:
    """Round the LP solution to integer batch counts, rounding up while enough pieces remain."""
    queues = list(classes.values())
    remaining = np.array([sum(count for _, count in queue) for queue in queues])
    solution = solve_configuration_lp(np.array(list(classes)), remaining, capacity)
    floored = [(config, int(uses)) for config, uses in solution]
    round_ups = [
        (config, 1) for config, _ in sorted(solution, key=lambda entry: -(entry[1] % 1))
    ]
    for config, requested in floored + round_ups:
        class_ids, required = np.unique(config, return_counts=True)
        count = min(requested, int((remaining[class_ids] // required).min()))
        remaining[class_ids] -= count * required
        batches = [_Batch(count, capacity)]
        for class_id in config:
            batches = [
                part
                for batch in batches
                for part in _assign_actual_lengths(batch, queues[class_id])
            ]
        yield from batches


def _assign_actual_lengths(batch: _Batch, queue: deque) -> Iterator[_Batch]:
    """Assign each sequence the next actual length in ``queue``, splitting where lengths change."""
    remaining = batch.count
    while remaining:
        run = queue[0]
        count = min(remaining, run[1])
        yield batch.adding(count, run[0])
        remaining, run[1] = remaining - count, run[1] - count
        if not run[1]:
            queue.popleft()


def _best_fit_decreasing(
    batches: list[_Batch], pending: np.ndarray, capacity: int
) -> list[_Batch]:
    """Pack by best fit decreasing. A sequence stays the best fit until a length no longer fits."""
    free_space = attrgetter("room")
    batches = sorted([*batches, _Batch(int(pending.sum()), capacity)], key=free_space)
    for length in np.flatnonzero(pending)[::-1].tolist():
        remaining = int(pending[length])
        while remaining:
            best_fit = batches.pop(bisect_left(batches, length, key=free_space))
            repeats = min(best_fit.room // length, remaining)
            count = min(best_fit.count, remaining // repeats)
            insort(batches, best_fit.adding(count, length, repeats), key=free_space)
            if count < best_fit.count:
                insort(
                    batches,
                    best_fit._replace(count=best_fit.count - count),
                    key=free_space,
                )
            remaining -= count * repeats
    return [batch for batch in batches if batch.runs]


def _build_plan(batches: list[_Batch]) -> PackingPlan:
    runs, first_sequence = [], 0
    for batch in batches:
        offset = 0
        for length, repeats in batch.runs:
            runs.append(
                (length, first_sequence, offset, repeats, batch.count * repeats)
            )
            offset += length * repeats
        first_sequence += batch.count
    *columns, piece_counts = (
        np.array(sorted(runs, reverse=True), np.int64).reshape(-1, 5).T
    )
    return PackingPlan(offsets_of(piece_counts)[:-1], *columns)
