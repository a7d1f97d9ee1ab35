"""Ertl's BagMinHash: signature slots collide with probability equal to weighted Jaccard similarity.

A shingle's weight is its frequency in a text. Each shingle seeds a Poisson process over the weight
levels 1, 2, 3, ..., which is identical across texts. A text uses only the points at levels up to
the shingle's weight. Each point is assigned to a random slot, and each slot keeps the minimum time.

The processes form a hierarchy. A process spanning several levels is split only when it has a point
early enough to affect the signature, so high-weight shingles cost little more than low-weight
ones. Times are integers so that results do not depend on batching.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillworth.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_of,
    row_indices,
    concat_ranges,
    row_sums,
    mix64,
)
from tillworth.llm.words import split_on_whitespace

_TICKS = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max


class Bags(NamedTuple):
    """Shingle multisets for a batch of texts: distinct shingles, weights and per-text offsets."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return Bags(self.shingles[entries], self.weights[entries], offsets_of(sizes))

    def as_sets(self) -> pa.Array:
        """Expand each bag to a set with one element per occurrence, preserving intersection sizes."""
        occurrence = concat_ranges(np.zeros_like(self.weights), self.weights).view(
            np.uint64
        )
        elements = mix64(np.repeat(self.shingles, self.weights) + occurrence).view(
            np.int64
        )
        offsets = offsets_of(self.weights)[self.offsets]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


class _Processes(NamedTuple):
    """Poisson processes over the ``width`` levels above ``low``, with their next arrival times."""

    entry: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        rows = np.flatnonzero(mask)
        return _Processes(*(column[rows] for column in self))


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Hash and count lowercase word n-grams. A text that is too short or empty yields one shingle."""
    words = split_on_whitespace(texts)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for i in range(shingle_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[i : i - shingle_size]

    counts = np.maximum(lengths - shingle_size + 1, 1)
    shingles = mix64(window_hashes[concat_ranges(starts, counts)])
    offsets = offsets_of(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.append(True, np.append(shingles[1:] != shingles[:-1], True))
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute one signature per bag, holding the earliest arrival time in each slot.

    Points are sampled up to a time horizon by which all slots are likely to be filled. Bags with an
    unfilled slot are retried with twice the horizon, so the result does not depend on the horizon.
    """
    total_weights = row_sums(bags.weights, bags.offsets)
    horizons = np.ceil(
        _TICKS * num_slots * (np.log(num_slots) + 2.5) / total_weights
    ).astype(np.int64)
    signatures = np.empty((len(total_weights), num_slots), np.int64)
    pending = np.arange(len(total_weights))
    while len(pending):
        signatures[pending] = _earliest_points(
            bags.take(pending), horizons[pending], num_slots
        )
        pending = pending[signatures[pending].max(axis=1) > horizons[pending]]
        horizons *= 2
    return signatures


def _earliest_points(bags: Bags, horizons: np.ndarray, num_slots: int) -> np.ndarray:
    entry_to_bag = row_indices(bags.offsets)
    leaves = _descend_to_leaf_levels(bags, horizons[entry_to_bag])
    bag_ids, seed, time = entry_to_bag[leaves.entry], leaves.seed, leaves.time
    min_times = np.full(len(horizons) * num_slots, _INFINITE_TIME)

    def update_slots(bag_ids: np.ndarray, draws: np.ndarray, times: np.ndarray) -> None:
        slot = (draws & 0xFFFFFF).view(np.int64) * num_slots >> 24
        np.minimum.at(min_times, bag_ids * num_slots + slot, times)

    update_slots(bag_ids, mix64(seed), time)
    while len(bag_ids):
        counts = ((horizons[bag_ids] - time) / _TICKS).astype(np.int64) + 1
        offsets = offsets_of(counts)
        draws = mix64(concat_ranges(seed.view(np.int64) + 1, counts).view(np.uint64))
        elapsed = offsets_of(_exponential_wait_times(draws))
        times = elapsed[1:] + np.repeat(time - elapsed[offsets[:-1]], counts)
        update_slots(np.repeat(bag_ids, counts), draws, times)
        seed = seed + counts.view(np.uint64)
        time = times[offsets[1:] - 1]
        active = np.flatnonzero(time <= horizons[bag_ids])
        bag_ids, seed, time = bag_ids[active], seed[active], time[active]
    return min_times.reshape(-1, num_slots)


def _descend_to_leaf_levels(bags: Bags, horizons: np.ndarray) -> _Processes:
    """Return the single-level processes within each shingle's weight with a point by its horizon."""
    # The root processes span the levels 1, 2, 3 to 4, 5 to 8, and so on.
    roots = []
    entry = np.arange(len(bags.shingles))
    low = 0
    while len(entry):
        lows = np.full(len(entry), low)
        widths = np.full(len(entry), max(low, 1))
        roots.append(_start_processes(bags, entry, lows, widths, after=0))
        low += max(low, 1)
        entry = entry[bags.weights[entry] > low]

    leaves, active = [], _concat_processes(roots)
    while len(active.entry):
        in_bounds = (active.time <= horizons[active.entry]) & (
            active.low < bags.weights[active.entry]
        )
        leaves.append(active.where(in_bounds & (active.width == 1)))
        parents = active.where(in_bounds & (active.width > 1))
        # A randomly chosen child inherits the point. Its sibling starts a new process at that time.
        seed = mix64(parents.seed)
        half = parents.width // 2
        offset = (seed >> 63).view(np.int64) * half
        children = _Processes(
            parents.entry, parents.low + offset, half, seed, parents.time
        )
        active = _concat_processes(
            [
                children,
                _start_processes(
                    bags, parents.entry, parents.low + half - offset, half, parents.time
                ),
            ]
        )
    return _concat_processes(leaves)


def _start_processes(
    bags: Bags,
    entry: np.ndarray,
    low: np.ndarray,
    width: np.ndarray,
    after: np.ndarray | int,
) -> _Processes:
    seed = mix64(
        bags.shingles[entry] + (2 * low + width).view(np.uint64) * GOLDEN_GAMMA
    )
    return _Processes(
        entry, low, width, seed, after + _exponential_wait_times(seed, width)
    )


def _concat_processes(groups: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*groups)))


def _exponential_wait_times(
    draws: np.ndarray, rate: np.ndarray | int = 1
) -> np.ndarray:
    """Sample exponential waiting times using the upper 40 bits of each random draw."""
    uniform = ((draws >> 24).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * (-_TICKS / rate)).astype(np.int64)
