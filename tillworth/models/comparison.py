"""Backtest of the three household valuation methods against actual spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from tillworth.models.boosting import SpendLearner
from tillworth.models.experiments import run_experiment
from tillworth.models.valuation import fit_value_models
from tillworth.operators.customers import customer_summary
from tillworth.operators.features import SPEND_TARGET, build_training_table
from tillworth.operators.formulas import cohort_summary
from tillworth.operators.joins import lookup_join
from tillworth.operators.lines import filter_not_null
from tillworth.operators.metrics import regression_metrics
from tillworth.operators.periods import calibration_window, training_cutoff
from tillworth.operators.rfm import filter_positive_monetary, rfm_summary
from tillworth.scratch import materialize
from tillworth.session import run_concurrently
from tillworth.settings import HORIZON_DAYS, LearningSettings, ProbabilisticSettings

FORECAST_COLUMNS = ("cohort_forecast", "probabilistic_forecast", "learned_forecast")


def compare_methods(
    lines: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    probabilistic: ProbabilisticSettings = ProbabilisticSettings(),
    learning: LearningSettings = LearningSettings(),
) -> DataFrame:
    """Return each household's revenue in the last horizon with three forecasts as of the cutoff."""
    cutoff = training_cutoff(lines, horizon_days)
    history = calibration_window(lines, cutoff)
    learned_df, cohort_df, probabilistic_df = run_concurrently(
        lines.sparkSession,
        lambda: _learned_forecast(
            build_training_table(lines, horizon_days, cutoff), learning
        ),
        lambda: _cohort_forecast(history, horizon_days),
        lambda: _probabilistic_forecast(history, horizon_days, probabilistic),
    )
    return (
        lookup_join(learned_df, cohort_df, ["start_month"], "left")
        .join(probabilistic_df, "household_key", "left")
        .select("household_key", SPEND_TARGET, *FORECAST_COLUMNS, "is_train")
    )


def compute_forecast_errors(comparison: DataFrame) -> DataFrame:
    """Compute each method's error metrics on the test households that have all three forecasts."""
    test_df = filter_not_null(comparison, *FORECAST_COLUMNS).where(~col("is_train"))
    forecasts = test_df.unpivot(
        SPEND_TARGET, list(FORECAST_COLUMNS), "method", "forecast"
    )
    return regression_metrics(forecasts, ["method"], predicted="forecast")


def _cohort_forecast(history: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast per acquisition month as average daily household revenue times the horizon."""
    revenue = col("average_sales") * col("average_purchase_freq") * horizon_days
    forecast = try_divide(revenue, col("max_days")).alias("cohort_forecast")
    return materialize(
        cohort_summary(customer_summary(history)).select("start_month", forecast)
    )


def _probabilistic_forecast(
    history: DataFrame, horizon_days: int, settings: ProbabilisticSettings
) -> DataFrame:
    buyers = filter_positive_monetary(rfm_summary(history))
    models = fit_value_models(buyers, settings)
    purchases = models.purchases.expected_purchases(horizon_days)
    forecast = purchases * models.spend.expected_average_sales()
    return buyers.select("household_key", forecast.alias("probabilistic_forecast"))


def _learned_forecast(training: DataFrame, settings: LearningSettings) -> DataFrame:
    learner = SpendLearner(settings)
    predictions = run_experiment(learner, learner.split(training)).predictions
    return predictions.withColumnRenamed("predicted_spend", "learned_forecast")
