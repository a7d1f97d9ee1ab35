"""Per-text losses under jointly estimated target and background n-gram models.

The models use interpolated absolute discounting: a discount is subtracted from each observed
n-gram's count, and each history's freed probability mass is redistributed by the next lower-order
model. The base model is uniform. Besides an n-gram's own counts, its losses therefore depend only
on its history (without the last token) and its suffix (without the first).
"""

import numpy as np
import pyarrow as pa

from tillworth.llm.arrays import offsets_of, row_sums
from tillworth.llm.gram_counts import CorpusCounts
from tillworth.llm.ngrams import GramCode, token_counts

# Losses are fixed-point integers at this scale, so totals are independent of summation order.
LOSS_UNITS_PER_BIT = 2**20


class ChunkGrams:
    """A chunk's sorted ``distinct`` n-grams of all orders, and where they occur in its texts."""

    def __init__(self, texts: pa.Table, encoding: GramCode):
        self._offsets = offsets_of(token_counts(texts))
        self._uniform = 1 / encoding.tokens
        # For each order, the index of each n-gram's suffix among the (n-1)-grams.
        self._endings: list[np.ndarray] = []
        ngrams_by_order, self._places = [], 0
        for ngrams in encoding.grams(texts):
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            suffixes = np.empty(len(distinct), np.int64)
            suffixes[inverse], self._places = self._places, inverse
            ngrams_by_order.append(distinct)
            self._endings.append(suffixes)
        self.distinct = np.concatenate(ngrams_by_order)

    def losses(
        self, counts: CorpusCounts, model: str, held_out: int, discount: float
    ) -> np.ndarray:
        """Return each text's loss under ``model``, excluding ``held_out`` occurrences per token."""
        stats = [counts.of_grams(model)]
        stats += [counts.of_histories(f"{stat}_{model}") for stat in ("total", "kinds")]
        probs, start = np.array([self._uniform]), 0
        for suffixes in self._endings:
            observed, total, num_types = (
                values[start : start + len(suffixes)] for values in stats
            )
            backoff_probs = probs[suffixes]
            count = np.maximum(observed - held_out, 0)
            total += count - observed
            num_types += np.sign(count) - np.sign(observed)
            smoothed = (
                np.maximum(count - discount, 0.0) + discount * num_types * backoff_probs
            )
            probs = np.where(total > 0, smoothed / np.maximum(total, 1), backoff_probs)
            start += len(suffixes)
        losses = np.rint(-np.log2(probs) * LOSS_UNITS_PER_BIT).astype(np.int32)
        return row_sums(losses[self._places], self._offsets)
