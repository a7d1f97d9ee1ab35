"""Exact model evaluation metrics. A metric is null when its denominator is zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillworth.functions.money import total
from tillworth.functions.statistics import value_range
from tillworth.operators.features import PURCHASE_TARGET, SPEND_TARGET
from tillworth.operators.ranking import with_running_total

REGRESSION_METRICS = ("mae", "mse", "rmse", "r2", "rmsle", "mape")
CLASSIFICATION_METRICS = (
    "accuracy",
    "auc",
    "recall",
    "precision_score",
    "f1",
    "kappa",
    "mcc",
)


def regression_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    actual: str = SPEND_TARGET,
    predicted: str = "predicted_spend",
) -> DataFrame:
    """Compute regression metrics per group.

    Spend can be zero or negative, so ``rmsle`` uses absolute values and ``mape`` (a fraction)
    excludes rows whose actual value is zero. ``r2`` is null when all actual values are equal.
    """
    y_true = col(actual).cast("double")
    y_pred = col(predicted)
    mse = avg((y_true - y_pred) ** 2)
    log_error = log1p(F.abs(y_true)) - log1p(F.abs(y_pred))
    return predictions.groupBy(*by).agg(
        count("*").alias("household_count"),
        total(actual).cast("double").alias("actual_sales"),
        avg(F.abs(y_true - y_pred)).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        when(value_range(y_true) > 0, 1 - try_divide(mse, var_pop(y_true))).alias("r2"),
        sqrt(avg(log_error**2)).alias("rmsle"),
        avg(F.abs(try_divide(y_true - y_pred, y_true))).alias("mape"),
    )


def classification_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    actual: str = PURCHASE_TARGET,
    predicted: str = "predicted_flag",
    score_col: str = "log_odds",
) -> DataFrame:
    """Compute confusion matrix metrics and the exact ROC AUC per group.

    AUC uses the Mann-Whitney U statistic: for each positive, count the lower-scored negatives plus
    half of the tied ones. A running total of counts per distinct score avoids a pairwise join.
    """
    is_positive = col(actual) == 1
    predicted_positive = col(predicted) == 1
    score_counts = predictions.groupBy(*by, score_col).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        count_if(is_positive & predicted_positive).alias("true_positives"),
        count_if(~is_positive & predicted_positive).alias("false_positives"),
    )
    cum_counts = with_running_total(
        score_counts, "negatives_so_far", col("negatives"), [score_col], by
    )
    positives, negatives, tp, fp = (
        F.sum(name).cast("double")
        for name in ("positives", "negatives", "true_positives", "false_positives")
    )
    fn, tn = positives - tp, negatives - fp
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    determinant = tp * tn - fp * fn
    return cum_counts.groupBy(*by).agg(
        total(col("positives") + col("negatives")).alias("household_count"),
        total("positives").alias("buyers"),
        try_divide(tp + tn, positives + negatives).alias("accuracy"),
        try_divide(u_statistic, positives * negatives).alias("auc"),
        try_divide(tp, positives).alias("recall"),
        try_divide(tp, tp + fp).alias("precision_score"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        try_divide(
            2 * determinant, (tp + fp) * negatives + positives * (fn + tn)
        ).alias("kappa"),
        try_divide(
            determinant, sqrt((tp + fp) * positives * negatives * (tn + fn))
        ).alias("mcc"),
    )
