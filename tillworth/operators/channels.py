"""CLV, customer acquisition cost and payback period by acquisition channel."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    lower,
    median,
    trim,
    try_divide,
    when,
)

from tillworth.operators.formulas import population_summary, with_clv_estimates
from tillworth.operators.lines import filter_not_null
from tillworth.operators.rfm import aggregate_daily_purchases
from tillworth.settings import PROFIT_MARGIN, FormulaSettings

UNKNOWN_CHANNEL = "unknown"


def with_channel(households: DataFrame, card_register: DataFrame) -> DataFrame:
    """Left join the card register to household-level rows; missing channels become ``unknown``."""
    return households.join(card_register, "household_key", "left").withColumn(
        "channel", _normalize_channel()
    )


def channel_clv_net_of_cost(
    customers: DataFrame,
    card_register: DataFrame,
    settings: FormulaSettings = FormulaSettings(),
) -> DataFrame:
    """Compute formula-based CLV per channel, net of its buyers' mean non-null acquisition cost."""
    avg_cost = try_divide(
        F.sum("acquisition_cost").cast("double"), count("acquisition_cost")
    )
    summary = population_summary(
        with_channel(customers, card_register),
        settings.churn_threshold,
        ["channel"],
        cost=avg_cost,
    )
    net_clv_cols = {
        "average_cost": col("cost"),
        "net_churn_method": col("clv_churn_method") - col("cost"),
        "net_lifetime_method": col("clv_lifetime_method") - col("cost"),
    }
    return with_clv_estimates(summary, settings).withColumns(net_clv_cols).drop("cost")


def channel_payback(
    lines: DataFrame, card_register: DataFrame, margin: float = PROFIT_MARGIN
) -> DataFrame:
    """Compute payback rate and median payback days per channel, for households with a known cost.

    A household breaks even on the first purchase date when its end-of-day cumulative profit covers
    its acquisition cost; later refunds do not reverse this. The exact median is cheap because Spark
    keeps one counter per distinct number of days.
    """
    window = Window.partitionBy("household_key").orderBy("day")
    cumulative_profit = F.sum("sales").over(window) * lit(Decimal(str(margin)))
    daily_totals = aggregate_daily_purchases(
        filter_not_null(lines, "household_key")
    ).withColumn("profit", cumulative_profit)
    payback_date = F.min(when(col("profit") >= col("acquisition_cost"), col("day")))
    household_payback = (
        filter_not_null(card_register, "acquisition_cost")
        .withColumn("channel", _normalize_channel())
        .join(daily_totals, "household_key", "left")
        .groupBy("household_key", "channel")
        .agg(datediff(payback_date, F.min("day")).alias("payback_days"))
    )
    return household_payback.groupBy("channel").agg(
        count("*").alias("household_count"),
        count("payback_days").alias("paid_back"),
        (count("payback_days") / count("*")).alias("paid_back_share"),
        median("payback_days").alias("median_payback_days"),
    )


def _normalize_channel() -> Column:
    """Trim and lowercase manually entered channel names, mapping null or blank to ``unknown``."""
    channel = lower(trim("channel"))
    return when(channel != "", channel).otherwise(UNKNOWN_CHANNEL)
