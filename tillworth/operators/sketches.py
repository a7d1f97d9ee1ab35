"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substring,
)

from tillworth.functions.dates import day_number, month_end, month_label, month_number
from tillworth.operators.lines import filter_not_null
from tillworth.scratch import materialize

# 2^12 registers: a standard error of 1.6% in at most 4 KB.
HLL_LG_CONFIG_K = 12
# Limits a quantile's rank error to 1/2000 of the group size.
QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error below 0.03% of all lines.
TRACKED_HOUSEHOLDS = 10_000
MERGE_GROUPS = 64


def approx_active_households(lines: DataFrame) -> DataFrame:
    """Estimate distinct households per category by month, by year and overall (``all``).

    Sketches are built once per month and unioned for the longer periods.
    """
    monthly_sketches = (
        filter_not_null(lines, "household_key", "ts", "commodity_desc")
        .groupBy("commodity_desc", month_number("ts").alias("month"))
        .agg(count("*").alias("lines"), _household_sketch().alias("sketch"))
    )
    month = month_label(month_end("month"))
    periods = array(month, substring(month, 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("commodity_desc", "period_name")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_households"),
        )
    )


def approx_trailing_households(
    lines: DataFrame, windows: Sequence[int] = (14, 28, 90)
) -> DataFrame:
    """Estimate distinct households over trailing ``windows`` (in days) for every date in range.

    Sketches are built once per day. Dates are partitioned into blocks the size of the longest
    window, and each partition includes a copy of the previous block to cover the lookback.
    """
    daily_sketches = materialize(
        filter_not_null(lines, "household_key", "ts")
        .groupBy(day_number("ts").alias("day"))
        .agg(_household_sketch().alias("sketch"))
    )
    date_spine = daily_sketches.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    block_id = floor(col("day") / max(windows))
    block_window = Window.partitionBy("block").orderBy("day")
    estimates = [
        struct(
            lit(window_days).alias("window_days"),
            hll_sketch_estimate(
                hll_union_agg("sketch").over(
                    block_window.rangeBetween(1 - window_days, 0)
                )
            ).alias("approx_households"),
        )
        for window_days in windows
    ]
    return (
        date_spine.join(daily_sketches, "day", "left")
        .withColumn("block", explode(array(block_id, block_id + 1)))
        .withColumn("estimates", array(estimates))
        .where(col("block") == block_id)
        .select(date_from_unix_date("day").alias("as_of_date"), inline("estimates"))
    )


def approx_basket_quantiles(
    baskets: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate basket total quantiles by month and overall (``all``), skipping null timestamps."""
    quantiles = percentile_approx(
        col("total_sales_basket").cast("double"),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        filter_not_null(baskets, "ts")
        .withColumn("period_name", explode(array(month_label("ts"), lit("all"))))
        .groupBy("period_name")
        .agg(count("*").alias("basket_count"), quantiles.alias("quantiles"))
        .select("*", explode(percentile_map).alias("percent_point", "approx_total"))
        .select("period_name", "percent_point", "basket_count", "approx_total")
    )


def approx_heavy_hitter_households(
    lines: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find households with at least ``min_share`` of all lines that have a household key.

    These are usually shared loyalty cards. The threshold is set 10% below ``min_share`` so that
    sketch error causes no false negatives. Sketches are merged in two stages to avoid sending
    every task's sketch to a single reducer.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1.25 / min_share)
    max_tracked = max(TRACKED_HOUSEHOLDS, 40 * top_k)
    partial_sketches = (
        filter_not_null(lines, "household_key")
        .select(
            "household_key",
            pmod(spark_partition_id(), MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(household_key, {max_tracked})").alias(
                "summary"
            ),
        )
    )
    # Without a grouping key, an empty partition would emit a sketch that Spark cannot merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
    )
    top_households = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    return merged.select(
        top_households.alias("household_key", "approx_lines"), "total_lines"
    ).where(col("approx_lines") >= threshold * col("total_lines"))


def _household_sketch() -> Column:
    return hll_sketch_agg("household_key", HLL_LG_CONFIG_K)
