"""Pack documents into training sequences without splitting any document that fits into one.

``tokenize_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates the token ids. Only a length histogram, one row per length, is
collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillworth.llm.arrays import to_binary_array, concat_ranges
from tillworth.llm.columns import valid_utf8_text
from tillworth.llm.linear_grouping import plan_packing
from tillworth.llm.tokens import ENCODED_SLICE_BYTES, Encoder
from tillworth.llm.workers import CachedBroadcast, slice_batches
from tillworth.operators.ranking import with_rank
from tillworth.scratch import materialize

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns ``PIECE_SCHEMA``; ``ids`` are little-endian unsigned 32-bit integers. Every piece except
    a document's first is full. A null or empty text yields one piece containing ``end_id``. Each
    row is a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    encoder = CachedBroadcast(documents.sparkSession, Encoder(tokenizer_file, end_id))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODED_SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            start = np.maximum(
                lengths[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity, 0
            )
            piece_offsets = np.append(offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    groups: int = 512,
    small_share: float = 0.25,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using linear grouping and best fit.

    Pieces longer than ``small_share`` of the capacity are rounded to at most ``groups`` sizes,
    which wastes at most one sequence per ``groups`` such pieces. Sequences are numbered from 0 and
    filled from offset 0, both without gaps. Pieces of equal length are assigned in ``doc_id`` and
    ``piece`` order, and duplicate rows are placed separately. Other columns are preserved unless a
    new column has the same name. Empty input produces empty output. Raises ``ValueError`` if a
    ``length`` is null or outside 1 to ``capacity``.
    """
    materialized = materialize(pieces.select(struct("*").alias("row")))
    histogram = np.zeros(capacity + 1, np.int64)
    length = when(col("row.length").between(1, capacity), col("row.length")).otherwise(
        0
    )
    for size, count in materialized.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    plan = plan_packing(histogram, groups, small_share)

    @arrow_udf("sequence_id long, offset long")
    def get_placement(ranks: pa.Array) -> pa.Array:
        placements = plan.place(ranks.to_numpy() - 1)
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    ranked = with_rank(
        materialized, "rank", [desc("row.length"), "row.doc_id", "row.piece"]
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col("place")[name])
    with_placement = ranked.withColumn("place", get_placement("rank"))
    return with_placement.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per :func:`pack_pieces` sequence, with its ``length``, ``ids`` and ``pieces``.

    ``pieces`` records where each document begins, which is needed to build attention masks.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
