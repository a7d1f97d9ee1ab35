"""Wu-Manber multi-pattern search over word sequences.

A cursor points to the last word of a candidate match. The block of words ending there is looked up
in a shift table, which gives how far the cursor can advance without missing a match. Patterns that
end in that block are checked only when the shift is zero. The text is split into fixed-size lanes
whose cursors advance together in one vectorised step.
"""

import numpy as np

from tillworth.llm.arrays import GOLDEN_GAMMA, concat_ranges

BLOCK_WORDS = 3
LANE_WORDS = 256
MAX_TABLE_BITS = 24


class WuManber:
    """Matcher for the patterns ``source[start : start + length]`` in arrays of word IDs."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._source, self._starts = source, starts
        self._block = min(BLOCK_WORDS, length)
        self._bits = min((16 * len(starts) * length).bit_length(), MAX_TABLE_BITS)
        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        ends = starts + length - 1
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(source, ends - shift)] = shift
        keys = self._bucket_keys(source, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._possible_ends(words)
        keys = self._bucket_keys(words, ends)
        first = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - first
        patterns = self._bucketed[concat_ranges(first, counts)]
        starts = np.repeat(ends, counts) - self.length + 1
        for offset in range(self.length):
            is_match = (
                words[starts + offset] == self._source[self._starts[patterns] + offset]
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(words), LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_ngrams(words, ends, self._block) >> (64 - self._bits)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys from the suffix hash, then the full n-gram hash for search within a bucket."""
        bucket = self._block_hashes(words, ends) << (64 - self._bits)
        return bucket | (_hash_ngrams(words, ends, self.length) >> self._bits)


def _hash_ngrams(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = (hashes + words[ends - offset].astype(np.uint64)) * GOLDEN_GAMMA
    return hashes
