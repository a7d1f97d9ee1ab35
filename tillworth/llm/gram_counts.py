"""Count every n-gram in a corpus and build per-chunk lookups of the corpus-wide counts.

Buckets also compute statistics for each history: the count of the n-grams that continue it
(``total``) and their distinct count (``kinds``). These n-grams are adjacent in sort order, so only
histories at a bucket boundary need a second aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.arrays import offsets_of, row_indices, row_sums, run_offsets
from tillworth.llm.compact import encode_varints, decode_varints
from tillworth.llm.gram_buckets import unpack_texts
from tillworth.llm.ngrams import MODELS, GramCode, token_counts

HISTORY_STATS = [f"{stat}_{model}" for stat in ("total", "kinds") for model in MODELS]
_BLOCK_SCHEMA = ", ".join(
    ["chunk long, bucket long, size long, first long, steps binary"]
    + [f"{model} binary" for model in MODELS]
)
_LOOKUP_SCHEMA = ", ".join(
    ["chunk long, bucket long, edge long"]
    + [f"{name} binary" for name in (*MODELS, *HISTORY_STATS)]
    + [f"edge_{name} long" for name in HISTORY_STATS]
)


def count_grams(
    chunks: DataFrame, encoder: GramCode, boundaries: np.ndarray
) -> DataFrame:
    """Count n-grams in a single shuffle.

    The result is the input to :func:`get_chunk_lookups` and :func:`collect_boundary_histories`.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, packed in zip(batch["chunk"].to_pylist(), batch["texts"]):
                yield _blocks(
                    chunk_id,
                    _count_chunk_grams(unpack_texts(packed), encoder),
                    boundaries,
                )

    blocks = chunks.select("chunk", "texts").mapInArrow(build_blocks, _BLOCK_SCHEMA)
    return blocks.groupBy("bucket").applyInArrow(
        lambda rows: _aggregate_bucket(rows, encoder), _LOOKUP_SCHEMA
    )


def get_chunk_lookups(counts_df: DataFrame) -> DataFrame:
    """Return one row per ``chunk`` and ``bucket``, with statistics for the n-grams in both."""
    return counts_df.where("edge IS NULL").select(
        "chunk", "bucket", *MODELS, *HISTORY_STATS
    )


def collect_boundary_histories(counts_df: DataFrame) -> pa.Table:
    """Collect corpus-wide statistics for the first and last history of every bucket."""
    sums = [F.sum(f"edge_{name}").alias(name) for name in HISTORY_STATS]
    return counts_df.where("edge IS NOT NULL").groupBy("edge").agg(*sums).toArrow()


class CorpusCounts:
    """Corpus-wide counts for one chunk's ascending distinct ``grams``, read from ``lookups``."""

    def __init__(
        self,
        grams: np.ndarray,
        lookups: pa.Table,
        encoder: GramCode,
        boundaries: np.ndarray,
        boundary_histories: pa.Table,
    ):
        self._answers = lookups.sort_by("bucket")
        histories = encoder.histories(grams)
        history_offsets = _history_run_offsets(
            histories, np.searchsorted(grams, boundaries)
        )
        self._run_sizes = np.diff(history_offsets)
        histories = pa.array(histories[history_offsets[:-1]])
        indices = (
            pc.index_in(histories, boundary_histories["edge"]).fill_null(-1).to_numpy()
        )
        self._at_edge = indices >= 0
        self._edges = boundary_histories.take(indices[indices >= 0])

    def of_grams(self, model: str) -> np.ndarray:
        """Return each n-gram's count for ``model``, one of ``MODELS``."""
        return _decode_counts(self._answers[model])

    def of_histories(self, stat: str) -> np.ndarray:
        """Return ``stat``, one of ``HISTORY_STATS``, for each n-gram's history."""
        values = _decode_counts(self._answers[stat])
        values[self._at_edge] = self._edges[stat].to_numpy()
        return np.repeat(values, self._run_sizes)


def _count_chunk_grams(texts: pa.Table, encoder: GramCode) -> dict[str, np.ndarray]:
    """Return a chunk's distinct ``gram`` values, ascending, with local counts for both ``MODELS``."""
    n_tokens = token_counts(texts)
    parts = {name: [] for name in ("gram", *MODELS)}
    for grams in encoder.grams(texts):
        sorted_grams = np.sort(grams)
        parts["gram"].append(
            distinct_grams := sorted_grams[run_offsets(sorted_grams)[:-1]]
        )
        for model, flag_column in MODELS.items():
            model_grams = np.sort(
                grams[np.repeat(texts[flag_column].to_numpy(), n_tokens)]
            )
            parts[model].append(
                np.diff(
                    np.searchsorted(model_grams, distinct_grams),
                    append=len(model_grams),
                )
            )
    return {name: np.concatenate(values) for name, values in parts.items()}


def _blocks(
    chunk_id: int, counts: dict[str, np.ndarray], boundaries: np.ndarray
) -> pa.RecordBatch:
    """Split one chunk's ``counts`` into one ``_BLOCK_SCHEMA`` row per non-empty bucket."""
    grams = counts["gram"]
    sizes = np.diff(np.searchsorted(grams, boundaries), prepend=0, append=len(grams))
    bucket_ids = np.flatnonzero(sizes)
    offsets = offsets_of(sizes[bucket_ids])
    deltas = np.diff(grams, prepend=grams[:1])
    deltas[offsets[:-1]] = 0
    return pa.record_batch(
        {
            "chunk": np.full(len(bucket_ids), chunk_id),
            "bucket": bucket_ids,
            "size": sizes[bucket_ids],
        }
        | {
            "first": grams[offsets[:-1]].view(np.int64),
            "steps": encode_varints(deltas, offsets),
        }
        | {model: encode_varints(counts[model], offsets) for model in MODELS}
    )


def _aggregate_bucket(blocks: pa.Table, encoder: GramCode) -> pa.Table:
    """Sum the counts across a bucket's ``blocks``.

    Each block gets one row of totals in its own n-gram order, omitting the n-grams themselves.
    """
    sizes = blocks["size"].to_numpy()
    offsets = offsets_of(sizes)
    grams = np.cumsum(decode_varints(blocks["steps"]))
    grams += np.repeat(
        blocks["first"].to_numpy().view(np.uint64) - grams[offsets[:-1]], sizes
    )
    distinct_grams, inverse = np.unique(grams, return_inverse=True)
    histories = encoder.histories(distinct_grams)
    history_offsets = run_offsets(histories)
    block_runs = _history_run_offsets(encoder.histories(grams), offsets)
    lookup_indices = row_indices(history_offsets)[inverse[block_runs[:-1]]]
    lookup_offsets = np.searchsorted(block_runs, offsets)
    boundary_indices = np.unique([0, len(history_offsets) - 2])

    lookups = {name: blocks[name] for name in ("chunk", "bucket")}
    boundary_histories = {"edge": histories[history_offsets[boundary_indices]]}
    for model in MODELS:
        counts = np.zeros(len(distinct_grams), np.int64)
        np.add.at(counts, inverse, _decode_counts(blocks[model]))
        lookups[model] = encode_varints(counts[inverse], offsets)
        for name, gram_values in (
            (f"total_{model}", counts),
            (f"kinds_{model}", counts > 0),
        ):
            history_sums = row_sums(gram_values, history_offsets)
            lookups[name] = encode_varints(history_sums[lookup_indices], lookup_offsets)
            boundary_histories[f"edge_{name}"] = history_sums[boundary_indices]
    return pa.concat_tables(
        [pa.table(lookups), pa.table(boundary_histories)], promote_options="default"
    )


def _history_run_offsets(histories: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal histories, splitting runs at block boundaries."""
    is_boundary = np.zeros(len(histories) + 1, np.bool_)
    is_boundary[run_offsets(histories)] = is_boundary[block_starts] = True
    return np.flatnonzero(is_boundary)


def _decode_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return decode_varints(packed).view(np.int64)
