"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType, StringType

from tillworth.scratch import materialize
from tillworth.session import get_shuffle_partitions

BROADCAST_BYTES_CONF_KEY = "spark.tillworth.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
SALT_BUCKETS_PER_PARTITION = 4
# Approximate per-task size limit for the build side of a shuffle hash join, which cannot spill.
HASH_JOIN_BYTES_PER_PARTITION = 64 * 2**20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    lookup_bytes: int | None = None,
    skewed: bool = True,
    row_keys: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``semi`` or ``anti`` join that handles hot keys in ``df``.

    For inner and left joins, ``lookup`` must have one row per key. It should be cheap to scan
    twice, unless ``lookup_bytes`` supplies the result of :func:`estimate_broadcast_size`. A small
    lookup is broadcast to avoid shuffling ``df``. Otherwise a shuffle join is used and hot keys
    are salted. Salting hashes every column, so prune unused columns first. If each lookup
    partition fits in a hash table, a shuffle hash join avoids sorting ``df`` and spilling.

    Three options tune the cost of a shuffle join without changing its result:

    - ``skewed=False`` leaves skew handling to adaptive query execution and scans ``df`` once;
    - ``row_keys``, a materialized table with the join keys of ``df``, is used to detect hot keys
      instead of scanning ``df`` again;
    - ``reused=True`` materializes the result so downstream consumers do not repeat the shuffle.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(estimate_broadcast_size(lookup)).first()[0]
    if lookup_bytes <= _get_broadcast_threshold(df):
        return _join(df, broadcast(lookup), on, how, nulls_match)
    hashed = lookup_bytes <= HASH_JOIN_BYTES_PER_PARTITION * get_shuffle_partitions(
        df.sparkSession
    )
    if skewed:
        joined = salted_join(
            df,
            lookup,
            on,
            how,
            nulls_match=nulls_match,
            row_keys=row_keys,
            hashed=hashed,
        )
    else:
        joined = _join(df, lookup, on, how, nulls_match, hashed)
    return materialize(joined) if reused else joined


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    row_keys: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Perform the salted shuffle join of :func:`lookup_join` without checking the lookup size."""
    if how in ("semi", "anti"):
        lookup = lookup.select(*on).distinct()

    hot_keys = broadcast(_find_hot_keys(df if row_keys is None else row_keys, on))
    num_buckets = coalesce("_pieces", lit(1))
    # Both hash inputs are stable across task retries. The column values distribute rows from the
    # same partition across salt buckets, and the partition ID distributes identical rows.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_hash = when(isnotnull("_pieces"), F.hash(spark_partition_id(), *hash_cols))
    salted_df = _join(df, hot_keys, on, "left", nulls_match=True).withColumn(
        "_salt", pmod(salt_hash.otherwise(0), num_buckets)
    )
    salted_lookup = _join(lookup, hot_keys, on, "left", nulls_match=True).withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    join_inputs = salted_df.drop("_pieces"), salted_lookup.drop("_pieces")
    return _join(*join_inputs, [*on, "_salt"], how, nulls_match, hashed).drop("_salt")


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate estimating hash table bytes. The only supported nested type is array."""
    sizes = [
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    ]
    return coalesce(F.sum(sum(sizes, lit(32))), lit(0))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    payload_bytes = lit(0)
    if isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = 8 * array_size(value).cast("long")
    elif isinstance(dtype, ArrayType):
        sizes = transform(value, lambda x: _estimate_value_bytes(x, dtype.elementType))
        payload_bytes = aggregate(
            sizes, lit(0).cast("long"), lambda acc, size: acc + size
        )
    return 16 + coalesce(payload_bytes, lit(0)).cast("long")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the join keys that need more than one salt bucket, with their bucket counts.

    Bucket size is the total row count over a fixed bucket count, which bounds the hot key count.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    bucket_size = key_counts.agg(
        ceil(F.sum("_rows") / (num_partitions * SALT_BUCKETS_PER_PARTITION))
    ).scalar()
    bucket_counts = key_counts.select(
        *on, ceil(col("_rows") / bucket_size).cast("int").alias("_pieces")
    )
    return materialize(bucket_counts.where(col("_pieces") > 1))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool,
    hashed: bool = False,
) -> DataFrame:
    """Perform an equi-join that preserves the column order of the left side."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    right = right.withColumnsRenamed(right_keys)
    right = right.hint("shuffle_hash") if hashed else right
    return left.join(right, condition, how).drop(*right_keys.values())
