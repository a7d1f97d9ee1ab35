"""Bootstrap confidence intervals for population-level CLV.

Implements the bucketed Poisson bootstrap of Chamandy et al. (2012), "Estimating Uncertainty for
Massive Data Streams". Households are randomly assigned to buckets, and each resample gives every
bucket a Poisson(1) weight. Households are scanned once, and the resampling cost is independent of
the number of households.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    stddev,
    try_divide,
    when,
)

from tillworth.functions.statistics import Z_95, deterministic_uniform
from tillworth.operators.formulas import churn_flag, clv_churn_method
from tillworth.settings import SEED, FormulaSettings

METRICS = ("average_sales", "average_purchase_freq", "churn_rate", "clv_churn_method")
# The Poisson(1) CDF evaluated at 0, 1, 2, ...
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
# Sum average basket values as decimals so that results are reproducible across runs.
_MEAN_DECIMAL_TYPE = "decimal(38,12)"


def clv_bootstrap_interval(
    customers: DataFrame,
    settings: FormulaSettings = FormulaSettings(),
    num_resamples: int = 500,
    num_buckets: int = 2048,
    seed: int = SEED,
) -> DataFrame:
    """Return each metric's exact point estimate, standard error and 95% confidence interval."""
    bucket = floor(deterministic_uniform(seed, "household_key") * num_buckets).alias(
        "bucket"
    )
    bucket_totals = customers.groupBy(bucket).agg(
        count("*").alias("households"),
        F.sum(col("avg_sales").cast(_MEAN_DECIMAL_TYPE))
        .cast("double")
        .alias("avg_sales"),
        F.sum("frequency").alias("frequency"),
        F.sum(churn_flag(settings.churn_threshold)).alias("churned"),
    )
    # Resample 0 gives every bucket a weight of 1, which yields the point estimate.
    is_original = col("resample") == 0
    weighted_buckets = (
        bucket_totals.withColumn(
            "resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("draw", deterministic_uniform(seed, "bucket", "resample"))
        .withColumn(
            "times", when(is_original, 1).otherwise(_poisson_count(col("draw")))
        )
    )
    resample_metrics = (
        weighted_buckets.groupBy("resample")
        .agg(
            _resampled_mean("avg_sales").alias("average_sales"),
            _resampled_mean("frequency").alias("average_purchase_freq"),
            _resampled_mean("churned").alias("churn_rate"),
        )
        .withColumn(
            "clv_churn_method",
            clv_churn_method(settings.margin, settings.churn_epsilon),
        )
    )
    margin_of_error = Z_95 * col("std_error")
    return (
        resample_metrics.unpivot("resample", list(METRICS), "metric", "value")
        .groupBy("metric")
        .agg(
            F.max(when(is_original, col("value"))).alias("estimate"),
            stddev(when(~is_original, col("value"))).alias("std_error"),
        )
        .withColumn("lower_95", col("estimate") - margin_of_error)
        .withColumn("upper_95", col("estimate") + margin_of_error)
    )


def _poisson_count(uniform_draw: Column) -> Column:
    return sum((uniform_draw >= threshold).cast("int") for threshold in _POISSON_CDF)


def _resampled_mean(sum_col: str) -> Column:
    weight = col("times")
    return try_divide(F.sum(weight * col(sum_col)), F.sum(weight * col("households")))
