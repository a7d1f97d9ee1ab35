"""Detect benchmark passages in documents to keep evaluation data out of the training set.

The benchmark is broadcast in size-limited chunks, each of which requires one Wu-Manber scan of the
documents. Document text is never shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    inline,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tillworth.llm.arrays import to_list_array, offsets_of, concat_ranges
from tillworth.llm.columns import let, text_digest, valid_utf8_text, with_struct_fields
from tillworth.llm.words import split_ascii_lowercase
from tillworth.llm.workers import CachedBroadcast, apply_text_udf
from tillworth.llm.wu_manber import WuManber
from tillworth.operators.joins import lookup_join
from tillworth.operators.ranking import with_running_total
from tillworth.scratch import materialize

WINDOW_WORDS = 13
BENCHMARK_CHUNK_BYTES = 8 * 2**20
_HITS_SCHEMA = "n_words long, positions array<long>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = 5,
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Annotate each document's ``text`` overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any ``window`` consecutive words of an item, or the whole item if it is shorter. Every word
    inside a matched window is a hit. These columns are added, replacing any with the same name:

    - ``n_words`` and ``n_hit``;
    - ``spans``: runs of consecutive hits, as zero-based ``start`` and exclusive ``end``;
    - ``item_ids``: the IDs of the matched items, as distinct sorted strings;
    - ``contaminated``: whether at least one word and at least ``percent``% of all words are hits.

    A null or empty text on either side has no words, so an empty benchmark matches nothing. An item
    without an ID produces hits but is not listed. Returns one row per row of ``documents``.
    """
    first_hits, *remaining_hits = (
        _find_hits(CachedBroadcast(documents.sparkSession, _WindowIndex(items, window)))
        for items in _iter_benchmark_chunks(benchmark, portion_bytes)
    )
    if not remaining_hits:
        return with_struct_fields(
            documents, let(first_hits, lambda hits: _summarize_hits(hits, percent))
        )

    digest = text_digest().alias("digest")
    hits_df = documents.select(
        struct("*").alias("row"), digest, first_hits.alias("hits")
    )
    hits_df = lookup_join(
        hits_df, _hits_by_text(documents, remaining_hits), ["digest"], "left"
    )
    hits = col("hits")
    for name in ("positions", "item_ids"):
        combined = array_union(col("hits")[name], coalesce(name, array()))
        hits = hits.withField(name, sort_array(combined))
    summary = let(hits, lambda merged: _summarize_hits(merged, percent))
    return with_struct_fields(hits_df, summary, within="row")


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped_df = documents.select(struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped_df, benchmark, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


class _WindowIndex:
    """Index of item windows, with one matcher per length so short items do not slow the rest."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = split_ascii_lowercase(items["text"].combine_chunks())
        self._vocabulary = words.spellings.unique()
        token_ids = words.positions_in(self._vocabulary)
        item_lengths = np.diff(words.offsets)
        self._searches = []
        for length in np.unique(
            np.minimum(item_lengths[item_lengths > 0], window)
        ).tolist():
            item_indices = np.flatnonzero(np.minimum(item_lengths, window) == length)
            window_counts = item_lengths[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], window_counts)
            window_tokens = np.lib.stride_tricks.sliding_window_view(token_ids, length)[
                starts
            ]
            _, unique_indices, pattern_ids = np.unique(
                window_tokens.view(f"V{length * token_ids.itemsize}").ravel(),
                True,
                True,
            )
            pattern_items = np.repeat(item_indices, window_counts)[
                np.argsort(pattern_ids)
            ]
            matcher = WuManber(token_ids, starts[unique_indices], length)
            self._searches.append(
                (matcher, pattern_items, offsets_of(np.bincount(pattern_ids)))
            )

    def hits(self, texts: pa.Array) -> pa.Array:
        words = split_ascii_lowercase(texts)
        token_ids = words.positions_in(self._vocabulary)
        offsets = words.offsets
        is_hit = np.zeros(len(token_ids), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for matcher, pattern_items, pattern_offsets in self._searches:
            starts, pattern_ids = matcher.find(token_ids)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            within_text = starts + matcher.length <= offsets[text_indices + 1]
            for word_offset in range(matcher.length):
                is_hit[starts[within_text] + word_offset] = True
            text_indices, pattern_ids = _unpack_pair(
                np.unique(_pack_pair(text_indices, pattern_ids)[within_text])
            )
            item_counts = (
                pattern_offsets[pattern_ids + 1] - pattern_offsets[pattern_ids]
            )
            item_indices = pattern_items[
                concat_ranges(pattern_offsets[pattern_ids], item_counts)
            ]
            text_item_pairs.append(
                _pack_pair(np.repeat(text_indices, item_counts), item_indices)
            )

        positions = np.flatnonzero(is_hit)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        matched_texts, matched_items = _unpack_pair(
            np.unique(np.concatenate(text_item_pairs))
        )
        columns = [
            pa.array(np.diff(offsets)),
            to_list_array(positions - offsets[text_indices], text_indices, len(texts)),
            to_list_array(
                self._item_ids.take(matched_items), matched_texts, len(texts)
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "positions", "item_ids"])


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pair(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << 32)


def _find_hits(index: CachedBroadcast[_WindowIndex]) -> Column:
    return apply_text_udf(lambda texts: index.value.hits(texts), _HITS_SCHEMA)


def _iter_benchmark_chunks(
    benchmark: DataFrame, portion_bytes: int
) -> Iterator[pa.Table]:
    """Yield all items in one or more tables, each at most one item over ``portion_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), valid_utf8_text().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= portion_bytes:
        yield items.toArrow()
        return
    sort_keys = [xxhash64("text"), "item_id"]
    items_with_offsets = materialize(
        with_running_total(items, "end", item_bytes, sort_keys)
    )
    for start in range(0, total_bytes, portion_bytes):
        yield items_with_offsets.where(
            col("end").between(start + 1, start + portion_bytes)
        ).toArrow()


def _hits_by_text(documents: DataFrame, hit_columns: list[Column]) -> DataFrame:
    """Merge the results of all ``hit_columns`` by text digest, omitting texts with no hits."""
    scans = [
        documents.select(text_digest().alias("digest"), inline(array(hits)))
        for hits in hit_columns
    ]
    hits_df = (
        reduce(DataFrame.unionByName, scans).where(size("positions") > 0).distinct()
    )
    aggregations = [
        flatten(collect_list(name)).alias(name) for name in ("positions", "item_ids")
    ]
    return materialize(hits_df.groupBy("digest").agg(*aggregations))


def _summarize_hits(hits: Column, percent: int) -> Column:
    positions = hits["positions"]
    n_words = hits["n_words"]
    n_hit = size(positions).cast("long")

    def find_span_boundaries(direction: int) -> Column:
        return F.filter(
            positions,
            lambda pos, i: ~get(positions, i + direction).eqNullSafe(pos + direction),
        )

    spans = zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct(array_compact(hits["item_ids"]))).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
    )
