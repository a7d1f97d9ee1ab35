"""Assign documents to shards balanced by byte size, using Karmarkar-Karp differencing.

Each group of documents starts as a partial partition with one non-empty part. The two partitions
with the largest spread are merged, pairing the largest part of one with the smallest of the other,
until one remains. Each task handles at most about ``fan_in`` items: larger inputs are first
partitioned within hash buckets, and the resulting parts become the items of the next level.
"""

import heapq
from collections.abc import Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, when, xxhash64

from tillworth.llm.columns import text_digest, text_or_empty, with_struct_fields
from tillworth.operators.joins import lookup_join
from tillworth.operators.ranking import with_rank
from tillworth.scratch import materialize

FAN_IN = 20_000


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    keep: Sequence[Column | str] = ("doc_id",),
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``size``, ``shard`` and ``slot`` within the shard.

    ``size`` is the UTF-8 byte length of ``text`` plus 1 for a separator; null text counts as empty.
    Rows with the same ``group_key`` (by default, the same text) share a shard. A group larger than
    the average shard size therefore gets its own shard, and the remaining shards are balanced. If
    there are fewer groups than shards, some shards stay empty.

    Slots are consecutive from 0, ordered by ``doc_id`` with nulls first; duplicate rows each get
    their own. The three new columns overwrite ``keep`` columns with the same names. Unused columns
    are pruned before the shuffle, and the result is independent of the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    group_hash = xxhash64(text_digest() if group_key is None else group_key).alias(
        "item"
    )
    size = (octet_length(text_or_empty()).cast("long") + 1).alias("size")
    rows_df = materialize(
        documents.select(struct(*keep).alias("row"), "doc_id", group_hash, size)
    )
    groups_df = materialize(rows_df.groupBy("item").agg(F.sum("size").alias("size")))
    sharded_df = lookup_join(
        rows_df,
        _assign_items_to_shards(groups_df, num_shards, max(fan_in, 16 * num_shards)),
        ["item"],
    )
    ranked_df = with_rank(sharded_df, "rank", ["doc_id", "item"], by=["shard"])
    assignment = struct("size", "shard", (col("rank") - 1).alias("slot"))
    return with_struct_fields(ranked_df, assignment, within="row")


def write_shards(
    documents: DataFrame,
    output_dir: str,
    num_shards: int,
    group_key: Column | None = None,
) -> None:
    """Write all columns as Parquet, partitioned by shard. ``output_dir`` must not already exist."""
    sharded_df = assign_shards(documents, num_shards, group_key, keep=["*"])
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def karmarkar_karp_partition(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Return each item's part index, numbering parts largest first. Position breaks ties in spread."""
    # A partial partition lists its non-empty parts, largest first, as (size, representative item).
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, position, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        num_unpaired = num_parts - len(second)
        merged = first[:num_unpaired]
        for (size, item), other in zip_longest(reversed(second), first[num_unpaired:]):
            if other:
                merges.append((other[1], item))
            merged.append((size + other[0] if other else size, item))
        merged.sort(reverse=True)
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], position, merged))

    assignments = np.zeros(len(sizes), np.int32)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for item, representative in reversed(merges):
        assignments[item] = assignments[representative]
    return assignments


def _assign_items_to_shards(
    items_df: DataFrame, num_shards: int, fan_in: int
) -> DataFrame:
    """Map each ``item`` to a ``shard``, recursing when there are more than ``fan_in`` items."""
    num_items = items_df.count()
    if num_items <= fan_in:
        partitioned_df = _partition_buckets(items_df, lit(0), num_shards)
        return partitioned_df.select("item", col("part").alias("shard"))

    num_buckets = -(-2 * num_items // fan_in)
    partitioned_df = _partition_buckets(
        items_df, pmod(xxhash64("item", lit(num_items)), num_buckets), num_shards
    )
    # Leave bucket 0 unaggregated so the next level has small items to balance the parts with.
    bundle_key = when(col("bucket") == 0, col("item")).otherwise(
        xxhash64("bucket", "part", lit(num_items))
    )
    bundles_df = partitioned_df.groupBy(bundle_key.alias("item")).agg(
        F.sum("size").alias("size")
    )
    assignments_df = _assign_items_to_shards(
        materialize(bundles_df), num_shards, fan_in
    ).withColumnRenamed("item", "bundle")
    members_df = partitioned_df.select("item", bundle_key.alias("bundle"))
    return materialize(
        lookup_join(members_df, assignments_df, ["bundle"], skewed=False).drop("bundle")
    )


def _partition_buckets(
    items_df: DataFrame, bucket: Column, num_parts: int
) -> DataFrame:
    def partition_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        return table.append_column(
            "part",
            pa.array(karmarkar_karp_partition(table["size"].to_pylist(), num_parts)),
        )

    bucketed = items_df.select(
        "item", "size", bucket.cast("long").alias("bucket")
    ).groupBy("bucket")
    return materialize(
        bucketed.applyInArrow(
            partition_bucket, "item long, size long, bucket long, part int"
        )
    )
