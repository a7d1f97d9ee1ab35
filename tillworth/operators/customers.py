"""Aggregate transaction lines to baskets, and baskets to households.

Both steps are plain aggregations, so Spark's map-side partial aggregation handles skew: even a
household key with a third of all lines sends its reducer only one row per group from each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tillworth.functions.dates import month_label, full_days_between
from tillworth.functions.money import safe_mean, total
from tillworth.operators.joins import lookup_join
from tillworth.operators.lines import filter_not_null
from tillworth.scratch import materialize

# Receipt numbers are reused, so identifying a basket requires a composite key.
BASKET_KEY = ("household_key", "basket_id")
SUMMARY_COLUMNS = (
    "household_key",
    "start_month",
    "time_days",
    "frequency",
    "total_sales",
    "avg_sales",
)


def aggregate_baskets(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate total sales and first and last timestamps by basket and ``group_cols``.

    A household's lines without a receipt number form an extra row with a null ``basket_id``. It
    does not count as a basket, but is needed to determine when the household was first seen.
    """
    return (
        filter_not_null(lines, "household_key")
        .groupBy(*BASKET_KEY, *group_cols)
        .agg(
            total("sales_value").alias("total_sales_basket"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("ts"),
        )
    )


def basket_totals(lines: DataFrame) -> DataFrame:
    """Return one row per basket, with its total sales and latest line timestamp."""
    return aggregate_baskets(filter_not_null(lines, "basket_id")).drop("first_ts")


def aggregate_households(baskets: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Roll up :func:`aggregate_baskets` to each household's basket count, sales and time range."""
    has_basket_id = isnotnull("basket_id")
    basket_ts = when(has_basket_id, col("ts"))
    return baskets.groupBy("household_key").agg(
        count("basket_id").alias("frequency"),
        total("total_sales_basket", where=has_basket_id).alias("total_sales"),
        F.min("first_ts").alias("first_ts"),
        F.min(basket_ts).alias("first_basket_ts"),
        F.max(basket_ts).alias("last_basket_ts"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )


def with_summary_columns(household_metrics: DataFrame) -> DataFrame:
    """Add the derived summary columns to the output of :func:`aggregate_households`."""
    return household_metrics.withColumns(
        {
            "start_month": month_label("first_ts"),
            "time_days": full_days_between(
                col("first_basket_ts"), col("last_basket_ts")
            ),
            "avg_sales": safe_mean(col("total_sales"), col("frequency")),
        }
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Return one summary row per household with at least one basket.

    ``start_month`` is the month of its earliest line, while ``time_days`` counts whole 24-hour
    periods between its first and last basket timestamps. ``frequency`` is its basket count, and
    ``total_sales`` and ``avg_sales`` are the sum and mean of its basket totals.
    """
    household_metrics = aggregate_households(aggregate_baskets(lines)).where(
        col("frequency") > 0
    )
    return with_summary_columns(household_metrics).select(*SUMMARY_COLUMNS)


def assign_cohort(lines: DataFrame) -> DataFrame:
    """Add the household's ``start_month`` to each line, or null if it has none."""
    start_months = (
        filter_not_null(lines, "household_key", "ts")
        .groupBy("household_key")
        .agg(month_label(F.min("ts")).alias("start_month"))
    )
    return lookup_join(lines, materialize(start_months), ["household_key"], "left")
