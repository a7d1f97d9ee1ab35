"""Store token ids as length-delimited, checksummed records, with an index for shuffled reads.

A records directory contains:

- ``part-N.records``: one record per document, in the format described in :mod:`framing`;
- ``part-N.index``: one ``INDEX_ENTRY`` per record;
- ``manifest``: a Parquet table with one row per part. It is committed last, and the directory is
  not readable until then.

Executors write and read the parts through PyArrow, so the directory must be on a file system
accessible to both PyArrow and Spark.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from tillworth.folders import list_names, resolve_hadoop_path
from tillworth.llm.arrays import to_binary_array, offsets_of
from tillworth.llm.columns import valid_utf8_text
from tillworth.llm.crc32c import Checksummer
from tillworth.llm.framing import encode_frames, decode_frames
from tillworth.llm.tokens import ENCODED_SLICE_BYTES, ID_TYPE, Encoder
from tillworth.llm.workers import (
    SLICE_BYTES,
    SLICE_ROWS,
    CachedBroadcast,
    slice_batches,
    slice_by_size,
)

# A record's byte offset, size in bytes, and token offset within its part.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("start", "<i8")])
MANIFEST_SCHEMA = "part int, records long, tokens long, bytes long"
RECORD_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids binary, part int, offset long"
)
_ENTRY_SCHEMA = "part int, offset long, size long, start long"


def write_token_records(
    documents: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the records in ``doc_id`` order.

    Token ids use two bytes if the vocabulary fits, otherwise four. Null or empty text produces a
    record containing only ``end_id``. Every row is written: null ``doc_id`` values sort first, and
    ties are broken by a hash of the text. Other columns are ignored. Empty input produces a
    directory with no parts.

    ``output_dir`` must be new or empty. Each shuffle partition is written as one part and renamed
    into place only when complete, so failed or duplicate task attempts are safe.
    """
    spark = documents.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    base_uri = _qualify_path(spark, output_dir)
    encoder = CachedBroadcast(spark, Encoder(tokenizer_file, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, ENCODED_SLICE_BYTES)
        first_slice = next(slices, None)
        if first_slice is not None:
            part = TaskContext.get().partitionId()
            totals = _write_part(
                chain([first_slice], slices), encoder.value, base_uri, part
            )
            yield pa.record_batch({"part": pa.array([part], pa.int32()), **totals})

    # Including the input partition id lets identical rows spread across output partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = documents.select(
        col("doc_id").cast("long"),
        valid_utf8_text().alias("text"),
        xxhash64(valid_utf8_text()).alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_records(
    spark: SparkSession, input_dir: str, seed: int | None = None
) -> DataFrame:
    """Read and verify the records in ``input_dir`` using the index, returning ``RECORD_SCHEMA`` rows.

    ``start`` is the record's global token offset, and ``ids`` are little-endian unsigned 32-bit
    integers. With a ``seed``, records are returned in a reproducible random order; only their index
    entries are shuffled. A corrupt record or index fails the read.
    """
    base_uri = _qualify_path(spark, input_dir)
    # An unpartitioned window is safe because the manifest has only one row per part.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    parts_df = manifest.withColumn(
        "start", coalesce(F.sum("tokens").over(preceding_window), lit(0))
    )
    parts_df = parts_df.repartitionById(
        1 + (manifest.agg(F.max("part")).first()[0] or 0), "part"
    )

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_index(
                base_uri, part["part"], part["records"], part["start"]
            )

    if seed is None:
        return parts_df.mapInArrow(
            lambda batches: _fetch_records(base_uri, read_entries(batches)),
            RECORD_SCHEMA,
        )
    shuffled_df = parts_df.mapInArrow(read_entries, _ENTRY_SCHEMA).orderBy(
        xxhash64("start", lit(seed))
    )
    return shuffled_df.mapInArrow(
        lambda batches: _fetch_records(base_uri, batches), RECORD_SCHEMA
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, base_uri: str, part: int
) -> dict[str, list[int]]:
    id_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    checksummer = Checksummer()
    num_records = 0
    num_tokens = 0
    bytes_written = 0
    with _create_file_atomically(
        base_uri, part, "index"
    ) as index, _create_file_atomically(base_uri, part, "records") as file:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids_per_doc = np.split(ids.astype(id_type), offsets[1:-1])
            frames = encode_frames(
                list(zip(batch["doc_id"].to_pylist(), ids_per_doc)), checksummer
            )
            entries = np.empty(len(frames), INDEX_ENTRY)
            entries["size"] = list(map(len, frames))
            entries["offset"] = bytes_written + offsets_of(entries["size"])[:-1]
            entries["start"] = num_tokens + offsets[:-1]
            index.write(entries.tobytes())
            bytes_written += file.write(b"".join(frames))
            num_records, num_tokens = num_records + len(frames), num_tokens + len(ids)
    return {"records": [num_records], "tokens": [num_tokens], "bytes": [bytes_written]}


def _read_index(
    base_uri: str, part: int, num_records: int, token_offset: int
) -> Iterator[pa.RecordBatch]:
    with _open_file(base_uri, part, "index") as index:
        if index.size() != num_records * INDEX_ENTRY.itemsize:
            raise OSError(f"the index of part {part} in {base_uri} is damaged")
        while content := index.read(SLICE_ROWS * INDEX_ENTRY.itemsize):
            entries = np.frombuffer(content, INDEX_ENTRY)
            yield pa.record_batch(
                {
                    "part": np.full(len(entries), part, np.int32),
                    "offset": entries["offset"].copy(),
                    "size": entries["size"].copy(),
                    "start": token_offset + entries["start"],
                }
            )


def _fetch_records(
    base_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    checksummer = Checksummer()
    for batch in batches:
        for row_slice in slice_by_size(
            batch["size"].to_numpy(), SLICE_BYTES, SLICE_ROWS
        ):
            entries = batch[row_slice]
            byte_ranges = list(
                zip(*(entries[name].to_pylist() for name in ("part", "offset", "size")))
            )
            frames = dict(_read_frames(base_uri, byte_ranges))
            records = decode_frames(
                [frames[byte_range] for byte_range in byte_ranges], checksummer
            )
            for (part, offset, _), record in zip(byte_ranges, records):
                if record is None:
                    raise OSError(
                        f"part {part} in {base_uri} is damaged at byte {offset}"
                    )
            doc_ids, ids = zip(*records)
            lengths = np.fromiter(map(len, ids), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        np.concatenate(ids, dtype=ID_TYPE), offsets_of(lengths)
                    ),
                    "part": entries["part"],
                    "offset": entries["offset"],
                }
            )


def _read_frames(
    base_uri: str, byte_ranges: list[tuple]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield each (part, offset, size) range with its bytes, coalescing adjacent ranges into one read."""
    for part, part_ranges in groupby(
        sorted(byte_ranges), lambda byte_range: byte_range[0]
    ):
        _, offsets, sizes = np.array(list(part_ranges)).T
        gap_indices = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
        with _open_file(base_uri, part, "records") as file:
            for starts, lengths in zip(
                np.split(offsets, gap_indices), np.split(sizes, gap_indices)
            ):
                reader = pa.BufferReader(
                    file.read_at(int(lengths.sum()), int(starts[0]))
                )
                for offset, size in zip(starts.tolist(), lengths.tolist()):
                    yield (part, offset, size), reader.read(size)


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Return ``directory`` as a fully qualified URI with a PyArrow-compatible scheme."""
    file_system, path = resolve_hadoop_path(spark, directory)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def _file_name(part: int, extension: str) -> str:
    return f"part-{part:06d}.{extension}"


def _open_file(base_uri: str, part: int, extension: str) -> pa.NativeFile:
    file_system, directory = FileSystem.from_uri(base_uri)
    return file_system.open_input_file(f"{directory}/{_file_name(part, extension)}")


@contextmanager
def _create_file_atomically(
    base_uri: str, part: int, extension: str
) -> Iterator[pa.NativeFile]:
    """Yield a hidden temporary file unique to the task attempt, and rename it on success."""
    file_system, directory = FileSystem.from_uri(base_uri)
    file_system.create_dir(directory)
    name = _file_name(part, extension)
    temp_path = f"{directory}/.{name}.{TaskContext.get().taskAttemptId()}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{directory}/{name}")
