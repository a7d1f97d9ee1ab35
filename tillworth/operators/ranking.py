"""Exact ranks and running totals for data too large for a single partition.

Rows are range-partitioned by sort order. Each partition is ranked or summed independently, then
offset by the totals of the preceding partitions. The partitioned data is checkpointed because
Spark samples the range boundaries and could choose different ones on recomputation.

``order_by`` must define a total order with no ties. Ending it with a unique key also lets Spark
split a heavily skewed value across partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillworth.operators.joins import lookup_join
from tillworth.scratch import materialize
from tillworth.session import get_shuffle_partitions

# monotonically_increasing_id stores a row's position within its partition in the lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1
_TEMP_COLUMNS = ("_group", "_range", "_before", "_first", "_all")


def with_rank(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, shuffling the rows once.

    A group may span multiple partitions. ``count_as`` names an optional group size column.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), name: position})
    )
    ranked = _with_offsets(partitioned, {name: lit(1)})
    ranked = ranked.withColumn(name, col("_before")[name] + col(name) + 1)
    count = col("_all")[name]
    if by:
        group_stats = ranked.groupBy(*by).agg(
            F.min(name).alias("_first"), F.count("*").alias("_all")
        )
        ranked = lookup_join(
            ranked.drop("_all"), materialize(group_stats), by, nulls_match=True
        )
        ranked = ranked.withColumn(name, col(name) - col("_first") + 1)
        count = col("_all")
    return ranked.withColumns({count_as: count} if count_as else {}).drop(
        *_TEMP_COLUMNS
    )


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    total_as: str | None = None,
) -> DataFrame:
    """Add the running total of ``amount``, including the current row, within each ``by`` group.

    A group may span multiple partitions. ``total_as`` names an optional group total column.
    """
    return with_running_totals(
        df, {name: amount}, order_by, by, total_as and {name: total_as}
    )


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    totals_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply :func:`with_running_total` to several amounts in one pass. Summing 1 gives the rank."""
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    if by:
        # Wrap the grouping columns in a struct to make their comparison null-safe.
        partitioned = _with_group_offsets(
            partitioned.withColumn("_group", struct(*by)), amounts
        )
        range_window = Window.partitionBy("_group", "_range")
    else:
        # Hash partitioning would assign several ranges to some tasks and none to others.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned = _with_offsets(partitioned, amounts).repartitionById(
            num_partitions, "_range"
        )
        range_window = Window.partitionBy("_range")
    running_window = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        n: col("_before")[n] + F.sum(amount).over(running_window)
        for n, amount in amounts.items()
    }
    totals = {
        total_col: col("_all")[name] for name, total_col in (totals_as or {}).items()
    }
    return partitioned.withColumns(running_totals | totals).drop(*_TEMP_COLUMNS)


def decile(rank_col: str, count_col: str) -> Column:
    """Return the decile (1 to 10) for a rank, given the total row count."""
    return (call_function("div", 10 * (col(rank_col) - 1), col(count_col)) + 1).cast(
        "int"
    )


def _with_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add the sums of preceding ranges and the grand totals. Collects one row per range."""
    range_totals = df.groupBy("_range").agg(*_sum_expressions(amounts))
    rows = range_totals.collect()
    offset_cols = []
    total_cols = []
    for name in amounts:
        sums = {row["_range"]: row[name] for row in rows}
        ordered_sums = [
            sums.get(range_id) or 0 for range_id in range(max(sums, default=0) + 1)
        ]
        offsets_csv = ",".join(map(str, accumulate(ordered_sums, initial=0)))
        # One literal for all offsets keeps the plan small when there are thousands of ranges.
        offsets = split(lit(offsets_csv), ",").cast(
            ArrayType(range_totals.schema[name].dataType)
        )
        offset_cols.append(offsets[col("_range")].alias(name))
        total_cols.append(element_at(offsets, -1).alias(name))
    return df.withColumns(
        {"_before": struct(*offset_cols), "_all": struct(*total_cols)}
    )


def _with_group_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add offsets and totals per group, without collecting since the group count is unbounded."""
    range_totals = df.groupBy("_group", "_range").agg(*_sum_expressions(amounts))
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in amounts
    ]
    total_cols = [F.sum(name).over(group_window).alias(name) for name in amounts]
    offsets = range_totals.select(
        "_group",
        "_range",
        struct(*offset_cols).alias("_before"),
        struct(*total_cols).alias("_all"),
    )
    return df.join(offsets, ["_group", "_range"])


def _sum_expressions(amounts: Mapping[str, Column]) -> list[Column]:
    return [F.sum(amount).alias(name) for name, amount in amounts.items()]
