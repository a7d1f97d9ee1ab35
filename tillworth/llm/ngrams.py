"""Map words to token ids and encode their n-grams as integers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillworth.llm.arrays import offsets_of, concat_ranges
from tillworth.llm.columns import valid_utf8_text
from tillworth.llm.words import split_and_strip_punctuation
from tillworth.llm.workers import slice_batches
from tillworth.operators.ranking import with_rank

# Special token ids for a text boundary and an out-of-vocabulary word.
BORDER, UNKNOWN = 0, 1
COUNTED_SLICE_BYTES = 8 * 2**20
# Maps each model to the column that flags its training texts.
MODELS = {"target": "member", "background": "scored"}


@dataclass(frozen=True)
class GramCode:
    """A uint64 encoding of n-grams of length 1 to ``order`` over ``tokens`` distinct token ids.

    An n-gram is a sentinel bit followed by its bit-packed tokens, the last in the lowest bits.
    Shorter n-grams therefore sort first, and those differing only in the last token are adjacent.
    """

    tokens: int
    order: int

    @property
    def bits(self) -> int:
        return (self.tokens - 1).bit_length()

    def grams(self, texts: pa.Table) -> Iterator[np.ndarray]:
        """Yield the n-grams ending at each token of ``texts``, one array per length from 1 up."""
        sizes = token_counts(texts)
        starts = offsets_of(sizes + self.order - 1)
        positions = concat_ranges(starts[:-1] + self.order - 1, sizes)
        padded = np.full(starts[-1], BORDER, np.uint32)
        padded[positions] = pc.list_flatten(texts["tokens"]).to_numpy()
        for length in range(1, self.order + 1):
            ngrams = np.ones(len(positions), np.uint64)
            for lag in reversed(range(length)):
                ngrams <<= self.bits
                ngrams |= padded[positions - lag]
            yield ngrams

    def histories(self, ngrams: np.ndarray) -> np.ndarray:
        """Drop the last token of each n-gram. The result fits in a signed 64-bit integer."""
        return (ngrams >> self.bits).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """The task-side subset of a ``size``-word vocabulary: its most frequent words, by token id."""

    commonest: pa.Array
    size: int
    order: int

    def __post_init__(self):
        if self.order * self.code.bits > 63:
            raise ValueError(
                f"{self.order}-grams of {self.size:,} words do not fit into 63 bits"
            )

    @property
    def code(self) -> GramCode:
        return GramCode(self.size + 2, self.order)

    @property
    def needs_join(self) -> bool:
        """Whether the full vocabulary has words that are missing from ``commonest``."""
        return len(self.commonest) < self.size

    def tokens_of(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each word's token id, and the distinct words that need a join to be resolved.

        Unresolved words get placeholder ids: -1 for the first, -2 for the second, and so on.
        """
        # Arrow builds a hash table per call, so build it from the batch's few distinct words.
        encoded = words.dictionary_encode()
        codes = pc.index_in(self.commonest, encoded.dictionary).fill_null(-1).to_numpy()
        present = np.flatnonzero(codes >= 0)
        tokens = np.full(len(encoded.dictionary), UNKNOWN)
        tokens[codes[present]] = present + UNKNOWN + 1
        unresolved = np.flatnonzero((tokens == UNKNOWN) & self.needs_join)
        tokens[unresolved] = -1 - np.arange(len(unresolved))
        return tokens[encoded.indices.to_numpy()], encoded.dictionary.take(unresolved)


def token_counts(texts: pa.Table) -> np.ndarray:
    """Count the ``tokens`` in each text: one per word, plus an end-of-text token."""
    return pc.list_value_length(texts["tokens"]).to_numpy().astype(np.int64)


def build_vocabulary(documents: DataFrame, min_count: int) -> DataFrame:
    """Assign a ``token`` to each ``word`` seen ``min_count`` or more times, most frequent first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, COUNTED_SLICE_BYTES):
            counts = pc.value_counts(
                split_and_strip_punctuation(batch["text"]).spellings
            )
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    texts = documents.select(valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word binary, count long")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    frequent_words = counts.where(col("count") >= min_count)
    ranked = with_rank(frequent_words, "rank", [desc("count"), "word"])
    return ranked.select("word", (col("rank") + UNKNOWN).alias("token"))


def collect_vocabulary(
    vocab: DataFrame, order: int, broadcast_words: int
) -> Vocabulary:
    """Count the :func:`build_vocabulary` rows and collect the ``broadcast_words`` most frequent."""
    top_words = (
        vocab.where(col("token") <= UNKNOWN + broadcast_words)
        .toArrow()
        .sort_by("token")
    )
    return Vocabulary(
        top_words["word"].combine_chunks().cast(pa.binary()), vocab.count(), order
    )
