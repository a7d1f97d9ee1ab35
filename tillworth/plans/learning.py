"""Training, validating and explaining the two boosted-tree models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworth.jobs.forecast import empty_forecast, forecast, train_models
from tillworth.jobs.retraining import ModelRegistry
from tillworth.jobs.tuning import run_tuning_job
from tillworth.models.boosting import (
    Learner,
    NoTrainingDataError,
    PurchaseLearner,
    SpendLearner,
)
from tillworth.models.comparison import compare_methods, compute_forecast_errors
from tillworth.models.ensembles import feature_importance
from tillworth.models.experiments import (
    Experiment,
    cross_validate,
    fit_on_training_set,
    run_experiment,
)
from tillworth.models.export import export_trees
from tillworth.operators.features import (
    PURCHASE_TARGET,
    SPEND_TARGET,
    build_training_table,
)
from tillworth.operators.insights import rank_by_purchase_probability, rank_by_spend
from tillworth.operators.lines import get_max_timestamp
from tillworth.reporting import log_table, format_output
from tillworth.scratch import materialize, new_scratch_path
from tillworth.sources.warehouse import read_lines

# Simulated quarterly retraining schedule, in days before the latest load.
RETRAINING_OFFSETS_DAYS = (180, 90, 0)


def fit_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the spend model and export it as ``model_trees`` rows for nightly scoring."""
    return _fit_and_export_trees(SpendLearner(), spark, data_dir)


def fit_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the purchase model and export it as ``model_trees`` rows for nightly scoring."""
    return _fit_and_export_trees(PurchaseLearner(), spark, data_dir)


def predict_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and rank each household's 90-day spend, and log the model's metrics."""
    experiment = _run_learner_experiment(SpendLearner(), spark, data_dir)
    log_table("spend model, metrics", experiment.metrics())
    ranked = rank_by_spend(experiment.predictions)
    return format_output(
        ranked,
        "household_key",
        SPEND_TARGET,
        "is_train",
        "predicted_spend",
        "spend_rank",
    )


def predict_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and rank each household's 90-day purchase probability, and log the metrics."""
    experiment = _run_learner_experiment(PurchaseLearner(), spark, data_dir)
    log_table("purchase model, metrics", experiment.metrics())
    return rank_by_purchase_probability(experiment.predictions).select(
        "household_key",
        PURCHASE_TARGET,
        "is_train",
        "purchase_probability",
        "no_purchase_probability",
        "predicted_flag",
        "purchase_rank",
    )


def cross_validate_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ten-fold cross-validation and test set metrics for the spend model."""
    learner = SpendLearner()
    return cross_validate(
        learner, _split_training_data(learner, spark, data_dir)
    ).report


def cross_validate_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stratified ten-fold cross-validation metrics for the purchase model."""
    learner = PurchaseLearner()
    return cross_validate(
        learner, _split_training_data(learner, spark, data_dir)
    ).report


def select_tree_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth for both models, ranking candidates by cross-validated loss."""
    return run_tuning_job(
        read_lines(spark, data_dir), new_scratch_path(spark, "tuning")
    )


def explain_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for each household's predicted spend."""
    return _compute_attributions(
        _run_learner_experiment(SpendLearner(), spark, data_dir), "predicted_spend"
    )


def explain_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for each household's purchase log-odds."""
    experiment = _run_learner_experiment(PurchaseLearner(), spark, data_dir)
    return _compute_attributions(experiment, "purchase_probability")


def forecast_next_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload both models, then forecast 90 days beyond the end of the data."""
    lines = read_lines(spark, data_dir)
    try:
        return forecast(lines, train_models(lines, new_scratch_path(spark, "models")))
    except NoTrainingDataError:
        return empty_forecast(lines)


def clv_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare formula, probabilistic and ML forecasts with actual spend, and log error metrics."""
    comparison = materialize(compare_methods(read_lines(spark, data_dir)))
    log_table(
        "errors on the test households that all methods cover",
        compute_forecast_errors(comparison),
    )
    return format_output(comparison)


def scheduled_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate quarterly retraining on the data loaded as of each run; return the registry log."""
    lines = read_lines(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    if last_loaded_at := get_max_timestamp(lines, "loaded_at"):
        for offset_days in RETRAINING_OFFSETS_DAYS:
            registry.retrain(lines, as_of=last_loaded_at - timedelta(days=offset_days))
    return registry.log.read().drop("seed", "train_share", "path", "serving_path")


def _split_training_data(
    learner: Learner, spark: SparkSession, data_dir: str
) -> DataFrame:
    return learner.split(
        build_training_table(read_lines(spark, data_dir)).drop("cutoff", "start_month")
    )


def _fit_and_export_trees(
    learner: Learner, spark: SparkSession, data_dir: str
) -> DataFrame:
    model = fit_on_training_set(learner, _split_training_data(learner, spark, data_dir))
    return export_trees(spark, {learner.name: model})


def _run_learner_experiment(
    learner: Learner, spark: SparkSession, data_dir: str
) -> Experiment:
    return run_experiment(learner, _split_training_data(learner, spark, data_dir))


def _compute_attributions(experiment: Experiment, output: str) -> DataFrame:
    """Return attributions for all households and log feature importance on the test set."""
    attributions = experiment.attributions()
    importance = feature_importance(attributions.where(~col("is_train")))
    log_table(
        "feature importance on the test households",
        importance.orderBy("importance_rank"),
    )
    return attributions.select(
        "household_key",
        "feature",
        "feature_value",
        "is_train",
        output,
        "base_value",
        "attribution",
    )
