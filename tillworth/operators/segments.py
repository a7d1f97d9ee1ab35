"""Household segmentation based on purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, lit, try_divide

from tillworth.functions.money import MONEY_TOTAL, total
from tillworth.operators.customers import BASKET_KEY
from tillworth.operators.lines import filter_not_null
from tillworth.operators.ranking import decile, with_running_total, with_running_totals
from tillworth.operators.rfm import days_since_last_purchase

SCORE_LEVELS = 5


def customer_value_deciles(lines: DataFrame) -> DataFrame:
    """Rank households by total basket sales, adding their decile and cumulative share of sales.

    Households with net refunds rank last, so the cumulative share can exceed 1 before ending at 1.
    """
    totals = (
        filter_not_null(lines, *BASKET_KEY)
        .groupBy("household_key")
        .agg(total("sales_value").alias("total_sales"))
    )
    order_by = [desc("total_sales"), "household_key"]
    ranked = with_running_totals(
        totals,
        {"sales_rank": lit(1), "sales_so_far": col("total_sales")},
        order_by,
        totals_as={"sales_rank": "households", "sales_so_far": "all_sales"},
    )
    share = try_divide(
        col("sales_so_far").cast("double"), col("all_sales").cast("double")
    )
    return ranked.select(
        "household_key",
        "total_sales",
        "sales_rank",
        decile("sales_rank", "households").alias("decile"),
        share.alias("cumulative_share"),
    )


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Score households from 1 (worst) to 5 (best) on recency, frequency and monetary value.

    A score is 1 plus the number of quintile boundaries that the value strictly exceeds, so ties
    get equal scores. This needs only four exact boundaries per metric rather than a full ranking.
    """
    metrics = {
        "r_score": -days_since_last_purchase(),
        "f_score": col("purchase_days"),
        "m_score": col("total_sales"),
    }
    values = rfm.select(
        [metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items()]
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, boundary in _compute_quintile_boundaries(
        values.unpivot([], None, "score", "merit")
    ).collect():
        scores[name] = scores[name] + (metrics[name] > lit(boundary)).cast("int")
    return rfm.select(
        "household_key",
        days_since_last_purchase().alias("days_silent"),
        "purchase_days",
        "total_sales",
        *[score.alias(name) for name, score in scores.items()],
    ).withColumn("segment", concat(*[col(name).cast("string") for name in scores]))


def _compute_quintile_boundaries(metric_values: DataFrame) -> DataFrame:
    """Return four rows per score: the exact 20th, 40th, 60th and 80th discrete percentiles."""
    counts = metric_values.groupBy("score", "merit").count()
    cum_counts = with_running_total(
        counts, "up_to", col("count"), ["merit"], ["score"], "everyone"
    )
    return (
        cum_counts.withColumn("level", explode(lit(list(range(1, SCORE_LEVELS)))))
        .where(col("up_to") * SCORE_LEVELS >= col("level") * col("everyone"))
        .groupBy("score", "level")
        .agg(F.min("merit").alias("border"))
        .select("score", "border")
    )
