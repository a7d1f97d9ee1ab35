"""Group a corpus's texts into token chunks and range-partition its n-grams into buckets.

A corpus has about as many n-grams as words, so shuffling one row per n-gram takes several times the
corpus size. Instead, each chunk sends one block of its distinct n-grams to each bucket and receives
one block back. A bucket is a range of n-grams, so blocks are delta-encoded and carry no text IDs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from tillworth.llm.arrays import offsets_of, run_offsets
from tillworth.llm.compact import serialize_table, unpacked_table
from tillworth.llm.ngrams import BORDER, UNKNOWN, GramCode, Vocabulary, token_counts
from tillworth.llm.words import split_and_strip_punctuation
from tillworth.llm.workers import CachedBroadcast, slice_batches

# Each bucket holds the n-grams of about this much text, regardless of corpus size.
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# A task buffers whole texts into a chunk until they contain this many n-grams.
ROWS_AT_ONCE = 1_000_000
# Sampling this many n-grams per bucket is enough to roughly balance the buckets.
SAMPLES_PER_BUCKET = 256
_CHUNK_SCHEMA = "text_bytes long, n_tokens long, texts binary, open_words array<binary>"


def tokenize_into_chunks(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per ``chunk``, whose serialized ``texts`` have ``tokens`` instead of ``text``.

    Chunk boundaries and IDs are nondeterministic, so materialize the result before using it.
    """
    broadcast_vocabulary = CachedBroadcast(texts.sparkSession, vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_word_chunks(slice_batches(batches)):
            words = rows["words"].combine_chunks()
            tokens, unresolved_words = broadcast_vocabulary.value.tokens_of(
                words.flatten()
            )
            offsets = offsets_of(pc.list_value_length(words).to_numpy())
            with_end_markers = np.insert(
                tokens, offsets[1:], BORDER
            ), offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "text_bytes": [pc.sum(rows["text_bytes"]).as_py() + len(rows)],
                    "n_tokens": [len(tokens) + len(rows)],
                    "texts": [
                        _pack_texts(
                            rows.drop(["words", "text_bytes"]), *with_end_markers
                        )
                    ],
                    "open_words": pa.ListArray.from_arrays(
                        [0, len(unresolved_words)], unresolved_words
                    ),
                }
            )

    chunks = texts.mapInArrow(tokenize, _CHUNK_SCHEMA)
    return chunks.withColumn("chunk", monotonically_increasing_id())


def resolve_open_words(
    chunks: DataFrame, vocabulary_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Resolve ``open_words`` to tokens by joining each to ``vocabulary_df`` once per chunk."""

    def resolve_chunk(chunk: pa.Table, matches: pa.Table) -> pa.Table:
        texts = unpack_texts(chunk["texts"][0])
        tokens = pc.list_flatten(texts["tokens"]).to_numpy().copy()
        resolved_tokens = np.full(-tokens.min(), UNKNOWN)
        resolved_tokens[matches["place"].to_numpy()] = matches["token"].to_numpy()
        tokens[tokens < 0] = resolved_tokens[-1 - tokens[tokens < 0]]
        packed = _pack_texts(
            texts.drop("tokens"), tokens, offsets_of(token_counts(texts))
        )
        return chunk.drop("texts").append_column("texts", pa.array([packed]))

    rare_words_df = vocabulary_df.where(
        col("token") > UNKNOWN + len(vocabulary.commonest)
    )
    unresolved_df = chunks.select(col("chunk").alias("asker"), posexplode("open_words"))
    matches_df = (
        unresolved_df.toDF("asker", "place", "word")
        .join(rare_words_df, "word")
        .drop("word")
    )
    texts_df = chunks.select("chunk", "text_bytes", "n_tokens", "texts")
    return (
        texts_df.groupBy("chunk")
        .cogroup(matches_df.groupBy("asker"))
        .applyInArrow(resolve_chunk, texts_df.schema)
    )


def unpack_texts(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize one chunk's ``texts`` into an Arrow table."""
    return unpacked_table(packed.as_buffer())


def compute_bucket_boundaries(
    chunks: DataFrame, encoder: GramCode, sample_size: int
) -> np.ndarray:
    """Return the lower bound of each bucket after the first, sizing buckets to fit in task memory.

    Boundaries are quantiles of a sample of the n-grams that the chunks emit. Each chunk
    deduplicates its n-grams, so none becomes a hot key. Boundaries determine where an n-gram is
    counted and do not affect its count.
    """
    total_bytes, total_tokens = chunks.agg(
        F.sum("text_bytes"), F.sum("n_tokens")
    ).first()
    n_buckets = (total_bytes or 0) // TEXT_BYTES_PER_BUCKET + 1
    if n_buckets == 1:
        return np.zeros(0, np.uint64)
    stride = (
        encoder.order * total_tokens // max(sample_size, SAMPLES_PER_BUCKET * n_buckets)
        + 1
    )

    def sample_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, packed in zip(batch["chunk"].to_pylist(), batch["texts"]):
                rng = np.random.default_rng(chunk_id)
                for grams in map(np.sort, encoder.grams(unpack_texts(packed))):
                    sample_indices = run_offsets(grams)[
                        rng.integers(stride) : -1 : stride
                    ]
                    yield pa.record_batch(
                        {"gram": grams[sample_indices].view(np.int64)}
                    )

    sample_table = (
        chunks.select("chunk", "texts").mapInArrow(sample_grams, "gram long").toArrow()
    )
    sample = np.sort(sample_table["gram"].to_numpy().view(np.uint64))
    n_buckets = min(n_buckets, len(sample)) or 1
    return np.unique(sample[np.arange(1, n_buckets) * len(sample) // n_buckets])


def _iter_word_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per chunk, replacing ``text`` with ``words`` and ``text_bytes``."""
    pending_batches, n_tokens = [], 0
    for batch in batches:
        flat_words, offsets = split_and_strip_punctuation(batch["text"])
        words = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat_words)
        rows = batch.drop_columns("text").append_column("words", words)
        pending_batches.append(
            rows.append_column("text_bytes", pc.binary_length(batch["text"]))
        )
        n_tokens += len(flat_words) + len(batch)
        if n_tokens >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(pending_batches)
            pending_batches, n_tokens = [], 0
    if n_tokens:
        yield pa.Table.from_batches(pending_batches)


def _pack_texts(rows: pa.Table, tokens: np.ndarray, offsets: np.ndarray) -> bytes:
    token_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)
    return serialize_table(rows.append_column("tokens", token_lists))
