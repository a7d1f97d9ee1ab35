"""Scoring, explanation and evaluation queries for the tree ensembles in ``model_trees``."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.models import ensembles
from tillworth.operators import categories, drift, insights, metrics
from tillworth.operators.features import (
    SPEND_TARGET,
    TARGETS,
    build_scoring_features,
    build_training_table,
)
from tillworth.reporting import format_output
from tillworth.scratch import materialize
from tillworth.sources.warehouse import LINE_COLUMNS, read_lines, read_table

_PURCHASE_SCORE_COLUMNS = (
    "sales_90_flag",
    "log_odds",
    "purchase_probability",
    "predicted_flag",
)


def score_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's predicted spend and purchase probability, with its rank by each."""
    scores = _prepare_scores_for_ranking(
        spark, data_dir, SPEND_TARGET, "predicted_spend", *_PURCHASE_SCORE_COLUMNS
    )
    ranked = insights.rank_by_purchase_probability(
        insights.rank_by_spend(scores), "log_odds"
    )
    prediction_columns = ("predicted_spend", "purchase_probability", "predicted_flag")
    return format_output(
        ranked,
        "household_key",
        *TARGETS,
        *prediction_columns,
        "spend_rank",
        "purchase_rank"
    )


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Shapley value for every score."""
    training = build_training_table(read_lines(spark, data_dir))
    attributions = ensembles.shapley_attributions(
        training, read_table(spark, data_dir, "model_trees")
    )
    return attributions.select(*ensembles.ATTRIBUTION_COLUMNS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ensemble's features by importance and report their direction of effect."""
    return ensembles.feature_importance(shapley_attributions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the spend ensemble, overall and per acquisition month."""
    cohort_scores = insights.with_overall_cohort(_score_training_table(spark, data_dir))
    return metrics.regression_metrics(cohort_scores, ["cohort"]).drop("actual_sales")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the purchase ensemble, overall and per acquisition month."""
    cohort_scores = insights.with_overall_cohort(_score_training_table(spark, data_dir))
    return metrics.classification_metrics(cohort_scores, ["cohort"]).drop("buyers")


def purchase_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table of buyers captured per purchase probability decile."""
    return insights.purchase_gains(
        _prepare_scores_for_ranking(spark, data_dir, *_PURCHASE_SCORE_COLUMNS)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 households by predicted spend, overall and per acquisition month."""
    return insights.top_customers_by_cohort(_score_training_table(spark, data_dir))


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all basket lines for the top 20 households by predicted spend."""
    return categories.customer_transactions(
        *_load_lines_and_top_customers(spark, data_dir)
    )


def categories_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 households' categories in descending order of line count."""
    return categories.categories_by_frequency(
        *_load_lines_and_top_customers(spark, data_dir)
    )


def categories_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 households' categories in descending order of sales."""
    return format_output(
        categories.categories_by_sales(*_load_lines_and_top_customers(spark, data_dir))
    )


def top_customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 households' categories by line count and by sales to guide offers."""
    return format_output(
        categories.rank_categories(*_load_lines_and_top_customers(spark, data_dir))
    )


def category_lift_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category lift for the top decile of households by predicted spend."""
    households = insights.flag_top_decile(
        _prepare_scores_for_ranking(spark, data_dir, "predicted_spend")
    )
    return categories.category_lift(read_lines(spark, data_dir), households)


def revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted 90-day revenue and the annualized value of a 10% uplift."""
    return format_output(
        insights.revenue_uplift(_score_training_table(spark, data_dir))
    )


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in current features and scores relative to the training cutoff."""
    current_features = build_scoring_features(read_lines(spark, data_dir))
    current_scores = ensembles.score_households(
        current_features, read_table(spark, data_dir, "model_trees")
    )
    return drift.drift_report(_score_training_table(spark, data_dir), current_scores)


def _score_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    training = build_training_table(read_lines(spark, data_dir))
    return ensembles.score_households(
        training, read_table(spark, data_dir, "model_trees")
    )


def _prepare_scores_for_ranking(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize scores to avoid re-evaluating the trees, since ranking reads its input twice."""
    return materialize(
        _score_training_table(spark, data_dir).select("household_key", *columns)
    )


def _load_lines_and_top_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    top_households = insights.top_customers(_score_training_table(spark, data_dir))
    return read_lines(spark, data_dir).select(*LINE_COLUMNS), top_households
