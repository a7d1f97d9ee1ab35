"""Compact binary serialization of tables and integers for shuffles, storage and broadcasts."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillworth.llm.arrays import to_binary_array, flatten_bytes, offsets_of


def serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize ``table`` to compressed Parquet, with encodings suited to lists of integers."""
    list_columns = [
        field.name for field in table.schema if pa.types.is_list(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(table),
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=[f"{name}.list.element" for name in list_columns],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpacked_table(
    packed: bytes | pa.Buffer, columns: list[str] | None = None
) -> pa.Table:
    """Deserialize the output of :func:`serialize_table`, optionally reading only ``columns``."""
    return pq.ParquetFile(pa.BufferReader(packed)).read(columns, use_threads=False)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints: 7 data bits and a continuation bit per byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = offsets_of(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, starts[offsets])


def decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`encode_varints` into a flat array of unsigned integers."""
    data, _ = flatten_bytes(encoded.combine_chunks())
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.uint64)
    sizes = np.diff(ends, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 0x7F
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return values
