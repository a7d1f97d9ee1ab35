"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Examples are partitioned into blocks. Rare terms have short posting lists, which are scanned in full.
Common terms would be far more expensive to scan, so their maximum weight per block is stored to
give an upper bound on scores. A query skips blocks that cannot reach its current top-k threshold.
"""

from typing import NamedTuple

import numpy as np

from tillworth.llm.arrays import offsets_of, row_indices, concat_ranges

MIN_BLOCK_SIZE = 32
MAX_BLOCKS = 64
# A term is common if it occurs in more than this fraction of the examples.
COMMON_SHARE = 1 / 12
# Limit on the number of scores held in memory per query batch.
MAX_SCORES = 2**22


class Vectors(NamedTuple):
    """Sparse row vectors with ascending ``terms`` and positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = self.sizes[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return Vectors(self.terms[entries], self.weights[entries], offsets_of(sizes))


class BlockMaxIndex:
    """An inverted index over ``examples``. Pruning works best when similar examples are adjacent."""

    def __init__(self, examples: Vectors, num_terms: int):
        num_examples = len(examples.sizes)
        self._block_size = max(MIN_BLOCK_SIZE, num_examples // MAX_BLOCKS + 1)
        self._blocks = num_examples // self._block_size + 1
        doc_freqs = np.zeros(num_terms, np.int64)
        np.add.at(doc_freqs, examples.terms, 1)
        self._is_common = doc_freqs > COMMON_SHARE * max(num_examples, MIN_BLOCK_SIZE)
        self._common_terms = np.flatnonzero(self._is_common)
        self._first_posting = offsets_of(doc_freqs * ~self._is_common)

        shape = self._blocks, len(self._common_terms), self._block_size
        self._common_weights = np.zeros(shape, np.float32)
        self._holders = np.empty(
            self._first_posting[-1], np.min_scalar_type(num_examples)
        )
        self._weights = np.empty(self._first_posting[-1], np.float32)
        # Build one block at a time to keep peak memory close to the size of the index.
        next_posting = self._first_posting.copy()
        for block, start in enumerate(range(0, num_examples, self._block_size)):
            rows = np.arange(start, min(start + self._block_size, num_examples))
            self._fill(block, examples.take(rows), next_posting)
        self._block_max = self._common_weights.max(axis=2).T

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` example indices and scores, breaking ties by lowest index.

        If fewer than ``k`` examples share a term with the query, pad with index -1 and score 0.
        """
        sizes = queries.sizes
        indices = np.full((len(sizes), k), -1)
        scores = np.zeros((len(sizes), k))
        nonempty_rows = np.flatnonzero(sizes)
        width = self._blocks * self._block_size
        batch_size = max(MAX_SCORES // (width + len(self._common_terms)), 1)
        buffer = np.empty((min(batch_size, len(nonempty_rows)), width))
        for start in range(0, len(nonempty_rows), batch_size):
            rows = nonempty_rows[start : start + batch_size]
            indices[rows], scores[rows] = self._search(
                queries.take(rows), k, buffer[: len(rows)]
            )
        return indices, scores

    def _fill(self, block: int, examples: Vectors, next_posting: np.ndarray) -> None:
        """Index one block of examples and advance each rare term's ``next_posting`` cursor."""
        terms, weights, offsets = examples
        row_ids = row_indices(offsets)
        is_common = self._is_common[terms]
        common = np.flatnonzero(is_common)
        rare = np.flatnonzero(~is_common)
        self._common_weights[block, self._column(terms[common]), row_ids[common]] = (
            weights[common]
        )

        packed_keys = np.sort(terms[rare].astype(np.int64) << 32 | rare)
        rare_terms = packed_keys >> 32
        rare = packed_keys & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(rare_terms, prepend=-1))
        counts = np.diff(starts, append=len(rare_terms))
        postings = concat_ranges(next_posting[rare_terms[starts]], counts)
        self._holders[postings] = block * self._block_size + row_ids[rare]
        self._weights[postings] = weights[rare]
        next_posting[rare_terms[starts]] += counts

    def _search(
        self, queries: Vectors, k: int, buffer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self._rare_scores(queries, buffer)
        query_weights = self._common_part(queries)
        max_scores = scores.max(axis=2)
        upper_bounds = max_scores + query_weights @ self._block_max
        for block in np.argsort(-upper_bounds.sum(axis=0)):
            active_rows = np.flatnonzero(
                upper_bounds[:, block] >= _top_k_threshold(max_scores, k)
            )
            if len(active_rows):
                full_scores = query_weights[active_rows] @ self._common_weights[
                    block
                ].astype(np.float64)
                full_scores += scores[active_rows, block]
                scores[active_rows, block], max_scores[active_rows, block] = (
                    full_scores,
                    full_scores.max(axis=1),
                )
        return _select_top_k(
            scores.reshape(len(scores), -1), _top_k_threshold(max_scores, k), k
        )

    def _rare_scores(self, queries: Vectors, buffer: np.ndarray) -> np.ndarray:
        """Compute partial scores from rare terms, indexed by query, block and position in block."""
        starts, counts = self._postings(queries.terms)
        weights = queries.weights.astype(np.float64)
        # Process one query at a time to keep postings and sums in the CPU cache.
        for row, term_slice in enumerate(
            map(slice, queries.offsets, queries.offsets[1:])
        ):
            postings = concat_ranges(starts[term_slice], counts[term_slice])
            products = np.repeat(weights[term_slice], counts[term_slice])
            products *= self._weights.take(postings)
            buffer[row] = np.bincount(
                self._holders.take(postings), products, buffer.shape[1]
            )
        return buffer.reshape(len(buffer), self._blocks, self._block_size)

    def _common_part(self, queries: Vectors) -> np.ndarray:
        """Return a dense matrix of common-term weights, with one row per query."""
        is_common = self._is_common[queries.terms]
        weights = np.zeros((len(queries.sizes), len(self._common_terms)))
        rows = row_indices(queries.offsets)[is_common]
        weights[rows, self._column(queries.terms[is_common])] = queries.weights[
            is_common
        ]
        return weights

    def _postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each term's posting list, which is empty for common terms."""
        starts = self._first_posting[terms]
        return starts, self._first_posting[terms + 1] - starts

    def _column(self, common_terms: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._common_terms, common_terms)


def _top_k_threshold(max_scores: np.ndarray, k: int) -> np.ndarray:
    """Return a positive lower bound for each query's top ``k`` matches, from per-block maxima."""
    lower_bounds = (
        np.sort(max_scores, axis=1)[:, -k]
        if 0 < k <= max_scores.shape[1]
        else np.zeros(len(max_scores))
    )
    return np.maximum(lower_bounds, np.finfo(np.float64).tiny)


def _select_top_k(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``k`` scores at or above its threshold."""
    row, example = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    example = example[np.lexsort((-scores[row, example], row))]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row = row[rank < k]
    example = example[rank < k]
    rank = rank[rank < k]
    indices = np.full((len(scores), k), -1)
    values = np.zeros((len(scores), k))
    indices[row, rank], values[row, rank] = example, scores[row, example]
    return indices, values
