"""Recency, frequency and monetary value (RFM) features for the probabilistic models.

A purchase is a calendar date on which a household has at least one line, regardless of amount.

- ``frequency``: number of purchase dates after the first
- ``recency``: days from the first purchase date to the last
- ``age_days``: days from the first purchase date to the end of the observation period
- ``monetary_value``: mean sales per repeat purchase date, or 0 if there are none
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    min_by,
    sqrt,
    to_date,
    try_divide,
    when,
)

from tillworth.functions.money import safe_mean, total
from tillworth.functions.statistics import pearson
from tillworth.operators.joins import lookup_join
from tillworth.operators.lines import filter_not_null, get_max_timestamp
from tillworth.operators.ranking import with_running_total
from tillworth.scratch import materialize
from tillworth.settings import HORIZON_DAYS

RFM_COLUMNS = ("household_key", "frequency", "recency", "age_days", "monetary_value")


def aggregate_daily_purchases(lines: DataFrame) -> DataFrame:
    """Sum sales per household and ``day``. Lines without a household are kept under a null key."""
    return (
        filter_not_null(lines, "ts")
        .groupBy("household_key", to_date("ts").alias("day"))
        .agg(total("sales_value").alias("sales"))
    )


def summarize_purchase_history(
    daily_purchases: DataFrame, **extra_measures: Column
) -> DataFrame:
    """Roll up the output of :func:`aggregate_daily_purchases` into per-household RFM inputs."""
    return daily_purchases.groupBy("household_key").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("day").alias("purchase_days"),
        min_by("sales", "day").alias("first_date_sales"),
        F.sum("sales").alias("total_sales"),
        *[measure.alias(name) for name, measure in extra_measures.items()],
    )


def rfm_from_history(
    history: DataFrame, observation_end: date | None = None
) -> DataFrame:
    """Add the RFM columns and exact ``repeat_sales`` to :func:`summarize_purchase_history` output.

    ``observation_end`` defaults to the latest date in the history, including lines without a
    household. Computing this default requires an extra scan.
    """
    if observation_end is None:
        observation_end = history.agg(F.max("last_date")).first()[0]
    frequency = col("purchase_days") - 1
    repeat_sales = col("total_sales") - col("first_date_sales")
    return filter_not_null(history, "household_key", "first_date").withColumns(
        {
            "frequency": frequency,
            "recency": datediff("last_date", "first_date").cast("long"),
            "age_days": datediff(lit(observation_end), "first_date").cast("long"),
            "monetary_value": safe_mean(repeat_sales, frequency),
            "repeat_sales": repeat_sales,
        }
    )


def rfm_summary(lines: DataFrame, observation_end: date | None = None) -> DataFrame:
    """Compute RFM per household as of ``observation_end``, which defaults to the latest date.

    The lines are scanned once and the aggregate is materialized, so the result is cheap to reuse.
    """
    if observation_end is not None:
        lines = lines.where(to_date("ts") <= lit(observation_end))
    return rfm_from_history(
        materialize(summarize_purchase_history(aggregate_daily_purchases(lines))),
        observation_end,
    )


def rfm_calibration_holdout(
    lines: DataFrame, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute RFM as of ``holdout_days`` before the latest date, plus holdout frequency and sales.

    Households first seen in the holdout period are excluded.
    """
    max_ts = get_max_timestamp(lines)
    calibration_end = max_ts and max_ts.date() - timedelta(days=holdout_days)
    is_holdout = col("day") > lit(calibration_end)
    daily_purchases = aggregate_daily_purchases(
        filter_not_null(lines, "household_key")
    ).select(
        "household_key",
        when(~is_holdout, col("day")).alias("day"),
        when(~is_holdout, col("sales")).alias("sales"),
        when(is_holdout, col("sales")).alias("later_sales"),
    )
    history = summarize_purchase_history(
        daily_purchases,
        holdout_frequency=count("later_sales"),
        holdout_sales=total("later_sales"),
    )
    return rfm_from_history(history, calibration_end)


def filter_positive_monetary(rfm: DataFrame) -> DataFrame:
    """Return repeat buyers with positive spend. The spend model is undefined for all others."""
    return rfm.where(col("monetary_value") > 0)


def filter_nonpositive_monetary(rfm: DataFrame) -> DataFrame:
    """Return the households excluded by :func:`filter_positive_monetary`, with a ``reason``."""
    reason = (
        when(col("frequency") == 0, "no_repeat")
        .when(col("monetary_value") == 0, "zero_spend")
        .otherwise("net_refund")
    )
    return rfm.where(col("monetary_value") <= 0).select(
        *RFM_COLUMNS, reason.alias("reason")
    )


def days_since_last_purchase() -> Column:
    """Return the days from a household's last purchase to the end of the observation period."""
    return col("age_days") - col("recency")


def frequency_spend_correlation(buyers: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between frequency and spend.

    ``buyers`` is the output of :func:`filter_positive_monetary`. The spend model assumes frequency
    and spend are independent. Spend is ranked in whole cents so that equal averages tie exactly.
    """
    frequency_ranks = materialize(_with_centred_rank(buyers, "frequency"))
    spend_ranks = _with_centred_rank(
        lookup_join(
            buyers, frequency_ranks.drop("households"), ["frequency"]
        ).withColumn("cents", expr("repeat_sales * 100 div frequency")),
        "cents",
        F.sum("rank").alias("other_ranks"),
        F.sum(col("rank") ** 2).alias("other_squares"),
    )
    denominator = sqrt(
        F.sum(col("households") * col("rank") ** 2) * F.sum("other_squares")
    )
    spearman = spend_ranks.agg(
        try_divide(F.sum(col("rank") * col("other_ranks")), denominator)
    )
    return buyers.agg(
        count("*").alias("household_count"),
        pearson("frequency", "monetary_value").alias("pearson"),
    ).withColumn("spearman", spearman.scalar())


def _with_centred_rank(
    buyers: DataFrame, value_col: str, *measures: Column
) -> DataFrame:
    """Group by ``value_col`` and add ``rank``, the group's mean rank minus the overall mean."""
    counts = buyers.groupBy(value_col).agg(count("*").alias("households"), *measures)
    cum_counts = with_running_total(
        counts, "up_to", col("households"), [value_col], total_as="everyone"
    )
    rank = col("up_to") - (col("households") + col("everyone")) / 2
    return cum_counts.withColumn("rank", rank).drop("up_to", "everyone")
