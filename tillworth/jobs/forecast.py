"""Forecast beyond the end of the data, using models saved by a separate training job."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillworth.models.boosting import create_learners
from tillworth.operators.features import (
    FEATURES,
    build_scoring_features,
    build_training_table,
)
from tillworth.reporting import format_output
from tillworth.session import map_concurrently
from tillworth.settings import HORIZON_DAYS, LearningSettings


def train_models(
    lines: DataFrame,
    folder: str,
    settings: LearningSettings = LearningSettings(),
    horizon_days: int = HORIZON_DAYS,
) -> dict[str, str]:
    """Fit both models on all households, save them in a new ``folder`` and return their paths.

    Raises ``NoTrainingDataError`` if the history is shorter than one horizon.
    """
    training_df = build_training_table(lines, horizon_days)
    learners = create_learners(settings)
    paths = {learner.name: f"{folder}/{learner.name}" for learner in learners}
    map_concurrently(
        lines.sparkSession,
        lambda learner: learner.fit(training_df).save(paths[learner.name]),
        learners,
    )
    return paths


def forecast(lines: DataFrame, model_paths: Mapping[str, str]) -> DataFrame:
    """Load the saved models and score all households, including new ones, on current features."""
    learners = create_learners(LearningSettings())
    models = map_concurrently(
        lines.sparkSession,
        lambda learner: PipelineModel.load(model_paths[learner.name]),
        learners,
    )
    return _select_predictions(build_scoring_features(lines), models)


def empty_forecast(lines: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the :func:`forecast` schema, for when no model was trained."""
    return _select_predictions(build_scoring_features(lines.limit(0)), [None, None])


def _select_predictions(
    df: DataFrame, models: Sequence[PipelineModel | None]
) -> DataFrame:
    for learner, model in zip(create_learners(LearningSettings()), models):
        df = learner.predict(model, df)
    return format_output(
        df, "household_key", *FEATURES, "predicted_spend", "purchase_probability"
    )
