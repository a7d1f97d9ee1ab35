"""Helpers for running NumPy and Arrow code on texts in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillworth.llm.columns import valid_utf8_text

Value = TypeVar("Value")

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096


class CachedBroadcast(Generic[Value]):
    """A bounded-size broadcast value, deserialized once per Python worker and reused across tasks.

    Each executor stores it on disk; pass an Arrow ``codec`` to compress it.
    """

    def __init__(self, spark: SparkSession, value: Value, codec: str | None = None):
        payload = cloudpickle.dumps(value)
        self._codec, self._size = codec, len(payload)
        payload = pa.compress(payload, codec, asbytes=True) if codec else payload
        self._broadcast = spark.sparkContext.broadcast({"packed": payload})

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "packed" in cache:
            payload = cache.pop("packed")
            if self._codec:
                payload = pa.decompress(payload, self._size, self._codec, asbytes=True)
            cache["value"] = cloudpickle.loads(payload)
        return cache["value"]


def slice_by_size(sizes: np.ndarray, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_by_size = np.searchsorted(
            ends, ends[start] - sizes[start] + max_bytes, "right"
        )
        stop = int(min(max(stop_by_size, start + 1), start + max_rows))
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Return slices of ``texts`` small enough to process at once, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes, max_rows)


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in slice_texts(batch["text"], max_bytes):
            yield batch[rows]
        _release_memory()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` as an Arrow UDF with one result per text, passing nulls as empty strings."""

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = slice_texts(texts, max_rows=max_rows)
        result = pa.concat_arrays([func(texts[rows]) for rows in slices])
        _release_memory()
        return result

    return apply_to_slices(valid_utf8_text(column))


def _release_memory() -> None:
    """Release unused Arrow memory so idle workers don't retain their peak usage after a stage."""
    pa.default_memory_pool().release_unused()
