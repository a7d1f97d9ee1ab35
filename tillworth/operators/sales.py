"""Sales totals and time series aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
)

from tillworth.functions.dates import period_end, period_number
from tillworth.functions.money import total


def total_sales(lines: DataFrame) -> DataFrame:
    """Return a single row with total sales across all lines, including refunds."""
    return lines.agg(total("sales_value").alias("total_sales"))


def reconcile_sales(lines: DataFrame) -> DataFrame:
    """Return a single row comparing total sales with the sales covered by each aggregation.

    Time series need a timestamp, baskets need both keys, and the probabilistic models need a
    household and a timestamp. Each difference from the total is the amount excluded due to nulls.
    """
    has_household, has_basket, has_ts = (
        isnotnull(name) for name in ("household_key", "basket_id", "ts")
    )
    return lines.agg(
        count("*").alias("line_count"),
        total("sales_value").alias("total_sales"),
        total("sales_value", where=col("sales_value") < 0).alias("refund_sales"),
        total("sales_value", where=has_ts).alias("dated_sales"),
        total("sales_value", where=has_household & has_basket).alias("basket_sales"),
        total("sales_value", where=has_household & has_ts).alias("rfm_sales"),
    )


def summarize_by_time(
    df: DataFrame,
    measures: Mapping[str, Column],
    period: str = "month",
    by: Sequence[str] = (),
    timestamp_col: str = "ts",
    fill: int | None = 0,
) -> DataFrame:
    """Aggregate ``measures`` into one gap-filled time series per group.

    ``period`` is day, week, month, quarter or year, and column ``<period>_end`` holds its last
    date. Each series spans its own first to last period, with missing values set to ``fill``.
    """
    aggregated = (
        df.where(isnotnull(timestamp_col))
        .groupBy(*by, period_number(timestamp_col, period).alias("_period"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return fill_gaps(aggregated, "_period", by).select(
        *by,
        period_end(col("_period"), period).alias(f"{period}_end"),
        *[coalesce(name, lit(fill)).alias(name) for name in measures],
    )


def fill_gaps(
    series: DataFrame,
    period: str,
    by: Sequence[str] = (),
    end_period: Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each missing period, up to ``end_period`` or the end of the series.

    ``series`` must have one row per group and period, so the number of periods bounds group size.
    """
    measure_fields = [
        field for field in series.schema if field.name not in (*by, period)
    ]
    grouped = series.groupBy(*by).agg(
        collect_list(struct(period, *[field.name for field in measure_fields])).alias(
            "_rows"
        )
    )
    existing_periods = col("_rows")[period]
    last_period = array_max(existing_periods) if end_period is None else end_period
    null_measures = [
        lit(None).cast(field.dataType).alias(field.name) for field in measure_fields
    ]
    missing_rows = transform(
        array_except(
            sequence(array_min(existing_periods), last_period), existing_periods
        ),
        lambda missing_period: struct(missing_period.alias(period), *null_measures),
    )
    return grouped.select(*by, inline(concat("_rows", missing_rows)))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum sales per calendar month, filling months without sales with 0."""
    return summarize_by_time(lines, {"sales_value": F.sum("sales_value")})


def weekly_category_sales(lines: DataFrame) -> DataFrame:
    """Return weekly line counts and sales for each category, from its first week to its last."""
    measures = {"line_count": count("*"), "sales_value": F.sum("sales_value")}
    categorized_lines = lines.where(isnotnull("commodity_desc"))
    return summarize_by_time(
        categorized_lines, measures, period="week", by=["commodity_desc"]
    )
