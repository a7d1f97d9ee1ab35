"""Customer value over time: cohort retention and profit curves, and month-end formula-based CLV.

Window partitions hold one row per month for a household or basket, so the date range bounds their
size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tillworth.functions.dates import (
    month_end,
    month_label,
    month_number,
    full_days_between,
)
from tillworth.functions.money import safe_mean, total
from tillworth.operators.customers import BASKET_KEY
from tillworth.operators.formulas import churn_flag, with_clv_estimates
from tillworth.operators.lines import filter_not_null
from tillworth.operators.sales import fill_gaps
from tillworth.scratch import materialize
from tillworth.settings import PROFIT_MARGIN, FormulaSettings


def cohort_value_curve(lines: DataFrame, margin: float = PROFIT_MARGIN) -> DataFrame:
    """Compute retention and realised profit per cohort and month, through the end of the data.

    ``retention`` is the share of the cohort with any line in that month. ``profit_per_household``
    is the cohort's cumulative profit divided by its initial size.
    """
    activity = materialize(
        filter_not_null(lines, "household_key", "ts")
        .groupBy("household_key", month_number("ts").alias("month"))
        .agg(F.sum("sales_value").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("household_key")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active"), F.sum("sales").alias("sales"))
    )
    last_month = activity.agg(F.max("month")).first()[0]
    curve = fill_gaps(
        activity, "month", ["cohort"], lit(last_month).cast("int")
    ).fillna(0)
    window = Window.partitionBy("cohort").orderBy("month")
    # Every household is active in its first month, so that month's count is the cohort size.
    cohort_size = first("active").over(window)
    return curve.select(
        month_label(month_end("cohort")).alias("start_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        col("active").alias("active_households"),
        (col("active") / cohort_size).alias("retention"),
        col("sales").alias("sales_value"),
        (margin * safe_mean(F.sum("sales").over(window), cohort_size)).alias(
            "profit_per_household"
        ),
    )


def clv_month_end_history(
    lines: DataFrame, settings: FormulaSettings = FormulaSettings()
) -> DataFrame:
    """Compute point-in-time population CLV at every month end, in one pass.

    A household snapshot is valid from one purchase month until the next. Snapshots are aggregated
    by validity interval first, so only the aggregates are exploded across the months they cover.
    """
    interval_totals = materialize(
        _build_household_snapshots(_expand_baskets_by_month(lines))
        .groupBy("month", "next_month")
        .agg(
            count("*").alias("households"),
            F.sum("avg_sales").alias("avg_sales"),
            F.sum("frequency").alias("frequency"),
            F.sum(churn_flag(settings.churn_threshold)).alias("churned"),
            F.max("time_days").alias("time_days"),
        )
    )
    last_month = interval_totals.agg(F.max("month")).first()[0]
    covered_months = sequence("month", coalesce(col("next_month") - 1, lit(last_month)))
    household_count = F.sum("households")
    summary = (
        interval_totals.withColumn("covered", explode(covered_months))
        .groupBy(month_end("covered").alias("month_end"))
        .agg(
            household_count.alias("household_count"),
            (F.sum("avg_sales") / household_count).alias("average_sales"),
            (F.sum("frequency") / household_count).alias("average_purchase_freq"),
            (F.sum("churned") / household_count).alias("churn_rate"),
            F.max("time_days").alias("max_days"),
        )
    )
    return with_clv_estimates(summary, settings)


def _expand_baskets_by_month(lines: DataFrame) -> DataFrame:
    """Expand each basket to one row per month it spans, with its timestamp as of that month.

    A basket takes the timestamp of its latest line, so the timestamp is only final (``settled``)
    in the basket's last month.
    """
    window = Window.partitionBy(*BASKET_KEY).orderBy("line_month")
    basket_months = (
        filter_not_null(lines, *BASKET_KEY, "ts")
        .groupBy(*BASKET_KEY, month_number("ts").alias("line_month"))
        .agg(F.sum("sales_value").alias("sales"), F.max("ts").alias("ts"))
        .withColumn("opens", row_number().over(window) == 1)
        .withColumn("resumes", lead("line_month").over(window))
    )
    covered_months = sequence("line_month", coalesce(col("resumes") - 1, "line_month"))
    has_lines = col("month") == col("line_month")
    return basket_months.withColumn("month", explode(covered_months)).select(
        "household_key",
        "month",
        "ts",
        (has_lines & col("opens")).alias("opens"),
        when(has_lines, col("sales")).alias("sales"),
        isnull("resumes").alias("settled"),
    )


def _build_household_snapshots(basket_months: DataFrame) -> DataFrame:
    """Build each household's month-end summary for every month in which it may have changed."""
    monthly = basket_months.groupBy("household_key", "month").agg(
        count_if("opens").alias("baskets"),
        total("sales").alias("sales"),
        F.min("ts").alias("earliest"),
        F.min(when(col("settled"), col("ts"))).alias("earliest_settled"),
        F.max("ts").alias("latest"),
    )
    window = Window.partitionBy("household_key").orderBy("month")
    frequency = F.sum("baskets").over(window)
    first_basket_ts = least(F.min("earliest_settled").over(window), "earliest")
    return monthly.select(
        "month",
        lead("month").over(window).alias("next_month"),
        frequency.alias("frequency"),
        safe_mean(F.sum("sales").over(window), frequency).alias("avg_sales"),
        full_days_between(first_basket_ts, F.max("latest").over(window)).alias(
            "time_days"
        ),
    )
