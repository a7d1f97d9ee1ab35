"""Formula-based customer lifetime value (CLV) for the average household in a group.

Both formulas start from the average historical profit per household. The churn method divides it
by the churn rate; the lifetime method annualizes it and multiplies by an assumed lifetime in
years.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from tillworth.operators.lines import filter_not_null
from tillworth.settings import FormulaSettings

DAYS_PER_YEAR = 365


def churn_flag(threshold: int) -> Column:
    """Return 1 if a household has at most ``threshold`` baskets, regardless of date, else 0."""
    return (col("frequency") <= threshold).cast("int")


def population_summary(
    customers: DataFrame,
    churn_threshold: int = FormulaSettings.churn_threshold,
    by: Sequence[str] = (),
    **extra_measures: Column,
) -> DataFrame:
    """Aggregate the CLV formula inputs over all households or per group.

    Households are weighted equally: ``average_sales`` is the mean of their average basket values.
    """
    return customers.groupBy(*by).agg(
        count("*").alias("household_count"),
        avg("avg_sales").alias("average_sales"),
        avg("frequency").alias("average_purchase_freq"),
        avg(churn_flag(churn_threshold)).alias("churn_rate"),
        F.max("time_days").alias("max_days"),
        *[measure.alias(name) for name, measure in extra_measures.items()],
    )


def cohort_summary(
    customers: DataFrame,
    churn_threshold: int = FormulaSettings.churn_threshold,
    cohort: str = "start_month",
) -> DataFrame:
    """Aggregate the CLV formula inputs per cohort, excluding households with a null cohort."""
    summary = population_summary(
        filter_not_null(customers, cohort), churn_threshold, by=[cohort]
    )
    return summary.withColumnRenamed("household_count", "cohort_size")


def clv_churn_method(margin: Column | float, epsilon: float) -> Column:
    """Return historical profit divided by the churn rate, smoothed by ``epsilon``."""
    return try_divide(_historical_profit(margin), col("churn_rate") + epsilon)


def clv_lifetime_method(margin: Column | float, years: Column | float) -> Column:
    """Return annualized profit times ``years``, or null if no household spans a full day."""
    return try_divide(
        _historical_profit(margin) * years, col("max_days") / DAYS_PER_YEAR
    )


def with_clv_estimates(summary: DataFrame, settings: FormulaSettings) -> DataFrame:
    """Add the churn-method and lifetime-method CLV columns to a summary of formula inputs."""
    return summary.withColumns(
        {
            "clv_churn_method": clv_churn_method(
                settings.margin, settings.churn_epsilon
            ),
            "clv_lifetime_method": clv_lifetime_method(
                settings.margin, settings.lifetime_years
            ),
        }
    )


def population_clv(
    customers: DataFrame, settings: FormulaSettings = FormulaSettings()
) -> DataFrame:
    """Return a single row with the CLV estimates for the average household."""
    return with_clv_estimates(
        population_summary(customers, settings.churn_threshold), settings
    )


def cohort_clv(
    customers: DataFrame,
    settings: FormulaSettings = FormulaSettings(),
    cohort: str = "start_month",
) -> DataFrame:
    """Estimate the CLV of the average household in each cohort."""
    summary = cohort_summary(customers, settings.churn_threshold, cohort)
    return with_clv_estimates(summary, settings)


def clv_sensitivity(
    customers: DataFrame,
    churn_thresholds: Sequence[int] = (2, 5, 10),
    margin_percents: Sequence[int] = (10, 15, 20),
    lifetime_years: Sequence[int] = (3, 5, 7),
    churn_epsilon: float = FormulaSettings.churn_epsilon,
) -> DataFrame:
    """Estimate each cohort's CLV for every combination of churn threshold, margin and lifetime.

    Households are aggregated once, then each cohort row is exploded into one row per scenario.
    """
    churn_rates = array([avg(churn_flag(threshold)) for threshold in churn_thresholds])
    cohorts = population_summary(
        filter_not_null(customers, "start_month"),
        by=["start_month"],
        churn_rates=churn_rates,
    )
    scenarios = [
        struct(
            lit(threshold).alias("churn_threshold"),
            lit(percent).alias("margin_percent"),
            lit(years).alias("lifetime_years"),
            col("churn_rates")[index].alias("churn_rate"),
        )
        for (index, threshold), percent, years in product(
            enumerate(churn_thresholds), margin_percents, lifetime_years
        )
    ]
    margin = col("margin_percent") / 100
    return (
        cohorts.drop("churn_rate")
        .select("*", inline(array(scenarios)))
        .select(
            "start_month",
            "churn_threshold",
            "margin_percent",
            "lifetime_years",
            "churn_rate",
            clv_churn_method(margin, churn_epsilon).alias("clv_churn_method"),
            clv_lifetime_method(margin, col("lifetime_years")).alias(
                "clv_lifetime_method"
            ),
        )
    )


def _historical_profit(margin: Column | float) -> Column:
    return col("average_sales") * col("average_purchase_freq") * margin
