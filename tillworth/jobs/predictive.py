"""Predictive job: predict spend and purchases, explain the predictions and rank categories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworth.models.boosting import Learner, create_learners
from tillworth.models.ensembles import ATTRIBUTION_COLUMNS, feature_importance
from tillworth.models.experiments import Experiment, cross_validate, run_experiment
from tillworth.models.export import export_trees
from tillworth.operators import insights
from tillworth.operators.categories import rank_categories
from tillworth.operators.features import FEATURES, TARGETS, build_training_table
from tillworth.reporting import log_table, format_output
from tillworth.scratch import materialize
from tillworth.session import map_concurrently, run_concurrently
from tillworth.settings import CampaignSettings, LearningSettings
from tillworth.sources.csv_lines import CsvFormat, staged_transactions
from tillworth.sources.outputs import write_outputs

PREDICTION_COLUMNS = (
    "household_key",
    *FEATURES,
    *TARGETS,
    "spend_is_train",
    "purchase_is_train",
    "predicted_spend",
    "purchase_probability",
    "spend_rank",
    "purchase_rank",
)


@dataclass(frozen=True)
class _TrainingResult:
    experiment: Experiment
    tables: dict[str, DataFrame]


def run_predictive_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learning: LearningSettings = LearningSettings(),
    campaign: CampaignSettings = CampaignSettings(),
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Read CSV transactions and write :func:`predictive_tables`, overwriting prior output."""
    with staged_transactions(spark, input_path, csv_format) as lines:
        write_outputs(spark, output_path, predictive_tables(lines, learning, campaign))


def predictive_tables(
    lines: DataFrame,
    learning: LearningSettings = LearningSettings(),
    campaign: CampaignSettings = CampaignSettings(),
) -> dict[str, DataFrame]:
    """Build the job's output tables, keyed by name.

    ``predictions`` ranks every household by both models. ``revenue_uplift`` estimates revenue from
    the assumed lift, and ``top_categories`` ranks the categories bought by the top households.
    ``model_trees`` holds both validated models for rescoring without retraining. Each model also
    has tables prefixed with ``spend_`` or ``purchase_``: ``setup``, ``cross_validation`` and
    ``metrics``, plus ``attributions`` and ``feature_importance`` for the test set.
    """
    spark = lines.sparkSession
    training_df = build_training_table(lines, campaign.horizon_days)
    results = map_concurrently(
        spark,
        lambda learner: _train_and_evaluate(learner, training_df),
        create_learners(learning),
    )
    spend, purchase = (result.experiment for result in results)
    top_households = insights.top_customers(spend.predictions, campaign.top_households)
    ranked, categories, trees = run_concurrently(
        spark,
        lambda: _rank(spend.predictions, purchase.predictions),
        lambda: rank_categories(lines, top_households),
        lambda: export_trees(
            spark, {exp.learner.name: exp.model for exp in (spend, purchase)}
        ),
    )
    tables = {
        "predictions": format_output(ranked, *PREDICTION_COLUMNS),
        "revenue_uplift": format_output(
            insights.revenue_uplift(spend.predictions, campaign)
        ),
        "top_categories": format_output(categories),
        "model_trees": trees,
    }
    return tables | {
        name: df for result in results for name, df in result.tables.items()
    }


def _train_and_evaluate(learner: Learner, training_df: DataFrame) -> _TrainingResult:
    """Train, validate and explain one model, and log its reports."""
    split_df = learner.split(training_df)
    cv_result = cross_validate(learner, split_df)
    experiment = run_experiment(learner, split_df, cv_result.model)
    setup, metrics, attributions = run_concurrently(
        training_df.sparkSession,
        lambda: materialize(learner.describe(split_df)),
        lambda: materialize(experiment.metrics()),
        lambda: materialize(
            experiment.attributions(test_only=True).select(*ATTRIBUTION_COLUMNS)
        ),
    )
    reports = {
        "setup": setup,
        "cross_validation": cv_result.report,
        "metrics": metrics,
        "feature_importance": materialize(feature_importance(attributions)),
    }
    for title, report in reports.items():
        log_table(f"{learner.name} model, {title}", report)
    tables = reports | {"attributions": attributions}
    return _TrainingResult(
        experiment, {f"{learner.name}_{name}": df for name, df in tables.items()}
    )


def _rank(spend_df: DataFrame, purchase_df: DataFrame) -> DataFrame:
    probabilities = purchase_df.select(
        "household_key",
        col("is_train").alias("purchase_is_train"),
        "purchase_probability",
    )
    joined = spend_df.withColumnRenamed("is_train", "spend_is_train").join(
        probabilities, "household_key"
    )
    return insights.rank_by_purchase_probability(insights.rank_by_spend(joined))
