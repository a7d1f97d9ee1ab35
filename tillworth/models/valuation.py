"""Household activity, purchase and CLV predictions from the BG/NBD and Gamma-Gamma models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from tillworth.functions.dates import month_end, month_label, month_number
from tillworth.functions.money import total
from tillworth.models.bgnbd import BgNbd, fit_bgnbd
from tillworth.models.gamma_gamma import GammaGamma, fit_gamma_gamma
from tillworth.models.newton import FitResult
from tillworth.operators.categories import top_category
from tillworth.operators.lines import filter_not_null
from tillworth.operators.ranking import with_rank
from tillworth.operators.rfm import days_since_last_purchase
from tillworth.scratch import materialize
from tillworth.session import run_concurrently
from tillworth.settings import PROFIT_MARGIN, ProbabilisticSettings

logger = logging.getLogger(__name__)

# Parameter estimates from the BG/NBD and Gamma-Gamma papers, with alpha converted from weeks to
# days. Used as defaults when households are scored without fitting a model.
PUBLISHED_PURCHASE_MODEL = BgNbd(r=0.243, alpha=30.898, a=0.793, b=2.426)
PUBLISHED_SPEND_MODEL = GammaGamma(p=6.25, q=3.74, v=15.44)

DAYS_PER_MONTH = 30
CHURN_P_ALIVE_THRESHOLD = 0.5


@dataclass(frozen=True)
class ValueModels:
    """A purchase model and a spend model, with their fit results."""

    purchases: BgNbd
    spend: GammaGamma
    fits: tuple[FitResult, ...] = ()


def fit_value_models(
    repeat_buyers: DataFrame, settings: ProbabilisticSettings = ProbabilisticSettings()
) -> ValueModels:
    """Fit both models concurrently on repeat buyers with positive spend.

    If the input is empty, there is nothing to score either. The result then has no fits and holds
    the published parameters only so that callers can still build their empty tables.
    """
    if repeat_buyers.isEmpty():
        logger.warning(
            "no household has repeat purchases of positive value; nothing was fitted"
        )
        return ValueModels(PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL)
    purchase_fit, spend_fit = run_concurrently(
        repeat_buyers.sparkSession,
        lambda: fit_bgnbd(repeat_buyers, settings.purchase_penalty),
        lambda: fit_gamma_gamma(
            repeat_buyers, settings.spend_penalty, settings.scale_money
        ),
    )
    return ValueModels(purchase_fit.model, spend_fit.model, (purchase_fit, spend_fit))


def probability_alive(rfm: DataFrame, model: BgNbd) -> DataFrame:
    """Add P(alive), the probability that each household is still an active customer."""
    return rfm.withColumn("probability_alive", model.probability_alive())


def probability_alive_matrix(
    rfm: DataFrame,
    model: BgNbd,
    max_frequency: int | None = None,
    max_recency: int | None = None,
) -> DataFrame:
    """Compute P(alive) on an integer frequency-recency grid, at an age of ``max_recency`` days.

    The limits default to the maximum frequency and age in ``rfm``, in which case an empty input
    gives an empty grid.
    """
    maxima = rfm.agg(
        *[coalesce(F.max(name), lit(-1)) for name in ("frequency", "age_days")]
    )
    frequency_limit, age_days = maxima.first()
    frequency_limit = int(frequency_limit if max_frequency is None else max_frequency)
    age_days = int(age_days if max_recency is None else max_recency)
    grid = rfm.sparkSession.range(frequency_limit + 1 if age_days >= 0 else 0).select(
        col("id").alias("frequency"),
        explode(sequence(lit(0), lit(age_days).cast("long"))).alias("recency"),
        lit(age_days).alias("age_days"),
    )
    return probability_alive(grid, model).drop("age_days")


def expected_average_sales(repeat_buyers: DataFrame, model: GammaGamma) -> DataFrame:
    """Add ``predicted_avg_sales``, the expected revenue per future purchase date."""
    return repeat_buyers.withColumn(
        "predicted_avg_sales", model.expected_average_sales()
    )


def expected_purchases(
    rfm: DataFrame, model: BgNbd, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Return the expected number of purchase dates per household and horizon in days."""
    return rfm.withColumn("horizon_days", explode(lit(list(horizons)))).withColumn(
        "expected_purchases", model.expected_purchases(col("horizon_days"))
    )


def model_log_likelihood(
    rfm: DataFrame, purchase_model: BgNbd, spend_model: GammaGamma
) -> DataFrame:
    """Compute each household's log-likelihood under both models. Shared cards are low outliers."""
    return rfm.select(
        "household_key",
        purchase_model.log_likelihood().alias("purchase_log_likelihood"),
        spend_model.log_likelihood().alias("spend_log_likelihood"),
    )


def discounted_clv(
    repeat_buyers: DataFrame,
    purchase_model: BgNbd,
    spend_model: GammaGamma,
    settings: ProbabilisticSettings = ProbabilisticSettings(),
) -> DataFrame:
    """Add both models' scores and the discounted revenue and profit over the forecast horizon.

    The revenue and profit column names include the horizon, e.g. ``predicted_clv_3mo``.
    """
    clv_col, profit_col = (
        f"predicted_{metric}_{settings.months}mo" for metric in ("clv", "profit")
    )
    weighted_sales = col("probability_alive") * col("predicted_avg_sales")
    return (
        expected_average_sales(
            probability_alive(repeat_buyers, purchase_model), spend_model
        )
        .withColumn(
            "_purchases",
            _cumulative_purchases_by_month(purchase_model, settings.months),
        )
        .withColumn(
            clv_col,
            weighted_sales
            * _discount_purchases(settings.months, settings.discount_rate),
        )
        .withColumn(profit_col, col(clv_col) * settings.margin)
        .drop("_purchases")
    )


def customer_equity_scenarios(
    repeat_buyers: DataFrame,
    purchase_model: BgNbd,
    spend_model: GammaGamma,
    horizons: Sequence[int] = (3, 6, 12),
    discount_percents: Sequence[int] = (0, 1, 2),
    margin: float = PROFIT_MARGIN,
) -> DataFrame:
    """Compute total CLV per acquisition cohort, horizon in months and monthly discount rate.

    Households with the same frequency and age have the same forecast up to a scale factor, so the
    series is evaluated once per (frequency, age) pair. The date range bounds the number of pairs.
    """
    weighted_sales = (
        purchase_model.probability_alive() * spend_model.expected_average_sales()
    )
    frequency_age_groups = (
        repeat_buyers.groupBy(
            month_label("first_date").alias("start_month"), "frequency", "age_days"
        )
        .agg(count("*").alias("households"), F.sum(weighted_sales).alias("worth"))
        .withColumn(
            "_purchases", _cumulative_purchases_by_month(purchase_model, max(horizons))
        )
    )
    scenarios = [
        struct(
            lit(months).alias("horizon_months"),
            lit(percent).alias("discount_percent"),
            F.sum("households").alias("household_count"),
            F.sum(col("worth") * _discount_purchases(months, percent / 100)).alias(
                "total_clv"
            ),
        )
        for months, percent in product(horizons, discount_percents)
    ]
    return (
        frequency_age_groups.groupBy("start_month")
        .agg(array(scenarios).alias("scenarios"))
        .select("start_month", inline("scenarios"))
        .withColumn(
            "profit_per_household", margin * col("total_clv") / col("household_count")
        )
    )


def active_base_history(lines: DataFrame, model: BgNbd) -> DataFrame:
    """Count known, expected active and likely churned households at each month end, in one pass.

    Lines are aggregated to one row per household and month, using a bitmask to count distinct
    purchase days. The last month is truncated at the latest date in the data. Lines with a null
    household key only extend the date range.
    """
    purchase_date = to_date("ts")
    monthly = materialize(
        filter_not_null(lines, "ts")
        .groupBy("household_key", month_number("ts").alias("month"))
        .agg(
            bit_count(bit_or(expr("shiftleft(1L, dayofmonth(ts))"))).alias("days"),
            F.min(purchase_date).alias("first_date"),
            F.max(purchase_date).alias("last_date"),
        )
    )
    max_date = lit(monthly.agg(F.max("last_date")).first()[0]).cast("date")
    window = Window.partitionBy("household_key").orderBy("month")
    snapshots = monthly.select(
        isnotnull("household_key").alias("known"),
        "month",
        coalesce(lead("month").over(window) - 1, month_number(max_date)).alias(
            "holds_until"
        ),
        (F.sum("days").over(window) - 1).alias("frequency"),
        F.min("first_date").over(window).alias("first_date"),
        "last_date",
    )
    as_of_date = least(month_end("covered"), max_date)
    month_end_snapshots = snapshots.withColumn(
        "covered", explode(sequence("month", "holds_until"))
    ).withColumns(
        {
            "as_of_date": as_of_date,
            "recency": datediff("last_date", "first_date"),
            "age_days": datediff(as_of_date, "first_date"),
        }
    )
    p_alive = when(col("known"), col("probability_alive"))
    return (
        probability_alive(month_end_snapshots, model)
        .groupBy("as_of_date")
        .agg(
            count_if("known").alias("household_count"),
            total(p_alive).alias("expected_alive"),
            count_if(p_alive < CHURN_P_ALIVE_THRESHOLD).alias("likely_lost"),
        )
    )


def win_back_list(
    repeat_buyers: DataFrame, lines: DataFrame, model: BgNbd
) -> DataFrame:
    """Rank likely churned repeat buyers by descending spend and add their top category."""
    churned = (
        probability_alive(repeat_buyers, model)
        .where(col("probability_alive") < CHURN_P_ALIVE_THRESHOLD)
        .select(
            "household_key",
            "probability_alive",
            days_since_last_purchase().alias("days_silent"),
            "total_sales",
        )
    )
    # Aggregating categories for all households takes one scan and avoids shuffling raw lines.
    candidates = churned.join(
        top_category(filter_not_null(lines, "ts")), "household_key", "left"
    )
    return with_rank(
        candidates, "win_back_rank", [desc("total_sales"), "household_key"]
    )


def _cumulative_purchases_by_month(model: BgNbd, months: int) -> Column:
    """Build an array of an active customer's cumulative expected purchases at months 0..``months``."""
    return transform(
        sequence(lit(0), lit(months)),
        lambda month: model.expected_purchases_if_alive(month * DAYS_PER_MONTH),
    )


def _discount_purchases(months: int, rate: float) -> Column:
    """Sum the monthly increments of ``_purchases``, each discounted from the end of its month."""
    purchases = col("_purchases")
    terms = [
        (purchases[m] - purchases[m - 1]) / (1 + rate) ** m
        for m in range(1, months + 1)
    ]
    return sum(terms, lit(0.0))
