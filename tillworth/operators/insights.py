"""Campaign targeting and revenue estimates based on model predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
)

from tillworth.functions.money import total
from tillworth.operators.features import PURCHASE_TARGET, SPEND_TARGET
from tillworth.operators.ranking import decile, with_rank
from tillworth.scratch import materialize
from tillworth.settings import CampaignSettings


def rank_by_spend(predictions: DataFrame) -> DataFrame:
    """Add ``spend_rank`` (1 is the highest predicted spend) and the ``households`` count."""
    return with_rank(predictions, "spend_rank", _spend_order(), count_as="households")


def rank_by_purchase_probability(
    predictions: DataFrame, score_col: str = "purchase_probability"
) -> DataFrame:
    """Add ``purchase_rank`` (1 is the highest ``score_col``) and the ``households`` count."""
    order_by = [desc(score_col), "household_key"]
    return with_rank(predictions, "purchase_rank", order_by, count_as="households")


def top_customers(
    predictions: DataFrame, top_n: int = CampaignSettings.top_households
) -> DataFrame:
    """Return the ``top_n`` households by predicted spend without a full sort."""
    return predictions.orderBy(*_spend_order()).limit(top_n)


def with_overall_cohort(households: DataFrame) -> DataFrame:
    """Explode each household into two ``cohort`` rows: its acquisition month and ``"all"``."""
    return households.withColumn("cohort", explode(array("start_month", lit("all"))))


def top_customers_by_cohort(
    predictions: DataFrame, top_n: int = CampaignSettings.top_households
) -> DataFrame:
    """Return the ``top_n`` households by predicted spend, per acquisition month and overall.

    For ``top_n`` up to 1000, Spark applies the limit in each task before the shuffle, so full
    groups are never shuffled to a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy("cohort").orderBy(*_spend_order())
    )
    return (
        with_overall_cohort(predictions)
        .withColumn("spend_rank", row_number)
        .where(col("spend_rank") <= top_n)
        .select(
            "cohort", col("spend_rank").cast("long"), "household_key", "predicted_spend"
        )
    )


def flag_top_decile(predictions: DataFrame) -> DataFrame:
    """Add an ``is_top`` flag for households in the top decile of predicted spend."""
    return rank_by_spend(predictions).withColumn(
        "is_top", decile("spend_rank", "households") == 1
    )


def predicted_revenue(predictions: DataFrame) -> DataFrame:
    """Return a single row with predicted and actual revenue over the prediction horizon."""
    return predictions.agg(
        count("*").alias("household_count"),
        total("predicted_spend").alias("predicted_revenue"),
        total(SPEND_TARGET).alias("actual_revenue"),
    )


def revenue_uplift(
    predictions: DataFrame, settings: CampaignSettings = CampaignSettings()
) -> DataFrame:
    """Return predicted revenue and the annualized uplift from the assumed campaign lift."""
    yearly_uplift = col("predicted_revenue") * settings.lift * settings.periods_per_year
    return predicted_revenue(predictions).withColumn("yearly_uplift", yearly_uplift)


def purchase_gains(predictions: DataFrame) -> DataFrame:
    """Build a gains table with buyer counts and predicted and actual purchase rates per decile.

    ``lift`` is the decile's purchase rate divided by the overall rate. ``cumulative_capture`` is
    the share of all buyers ranked in or above that decile. Both are null if there are no buyers.
    """
    ranked = rank_by_purchase_probability(predictions, "log_odds")
    deciles = materialize(
        ranked.groupBy(decile("purchase_rank", "households").alias("decile")).agg(
            count("*").alias("household_count"),
            count_if(col(PURCHASE_TARGET) == 1).alias("buyers"),
            avg("purchase_probability").alias("mean_probability"),
        )
    )
    cumulative_sums = [total("buyers", where=col("decile") <= i) for i in range(1, 11)]
    num_households, *cum_buyers = deciles.agg(
        total("household_count"), *cumulative_sums
    ).first()
    rate = col("buyers") / col("household_count")
    total_buyers = lit(cum_buyers[-1])
    return deciles.withColumns(
        {
            "purchase_rate": rate,
            "lift": try_divide(rate * num_households, total_buyers),
            "cumulative_capture": try_divide(
                lit(cum_buyers)[col("decile") - 1], total_buyers
            ),
        }
    )


def _spend_order() -> list[Column | str]:
    return [desc("predicted_spend"), "household_key"]
