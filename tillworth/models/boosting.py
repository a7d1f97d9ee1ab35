"""Gradient-boosted tree models for household spend (regression) and purchase (classification).

Both are MLlib pipelines over the seven features, so a fitted model is saved and loaded like any
``PipelineModel``. The household key and the other model's target are never used as features.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworth.functions.special import logistic, softplus
from tillworth.models.ensembles import PURCHASE_MODEL, SPEND_MODEL
from tillworth.models.export import LOG_ODDS_PER_MARGIN
from tillworth.models.layout import repartition_for_training
from tillworth.operators import metrics, splits
from tillworth.operators.features import FEATURES, PURCHASE_TARGET, SPEND_TARGET
from tillworth.scratch import materialize
from tillworth.settings import LearningSettings


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty, e.g. with less than one horizon of history."""


class Learner(ABC):
    """Base class for a model's train/test split, fitting, prediction and evaluation."""

    name: str
    task: str
    target: str
    # Columns used to stratify the folds.
    strata: Sequence[str]
    # Output columns of ``measure``: totals of the evaluated data, and evaluation metrics.
    count_columns: Sequence[str]
    metric_columns: Sequence[str]
    loss_name: str
    # The columns that ``predict`` adds, with their types.
    outputs: Mapping[str, str]

    def __init__(self, settings: LearningSettings = LearningSettings()):
        self.settings = settings

    @abstractmethod
    def split(self, households: DataFrame) -> DataFrame:
        """Add the ``is_train`` column marking the train/test split."""

    @abstractmethod
    def measure(self, predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute evaluation metrics for each group of predictions."""

    @abstractmethod
    def loss(self) -> Column:
        """Return the per-household loss, whose mean is used to compare models."""

    @abstractmethod
    def loss_by_trees(self, model: PipelineModel, households: DataFrame) -> list[float]:
        """Evaluate the training objective on ``households`` after each boosting iteration."""

    @abstractmethod
    def _apply(self, model: PipelineModel, households: DataFrame) -> DataFrame:
        """Add the prediction columns listed in ``outputs``."""

    @abstractmethod
    def _stages(self) -> list:
        """Return the stages that follow the ``_features`` assembler, with the GBT stage last."""

    def fit(self, train: DataFrame) -> PipelineModel:
        """Fit the model on all rows of ``train``. Raise ``NoTrainingDataError`` if it is empty."""
        row_count = train.count()
        if row_count == 0:
            raise NoTrainingDataError(
                f"the {self.name} model has no training households"
            )
        return self.fit_laid_out(self.lay_out(train, row_count))

    def lay_out(
        self, train: DataFrame, row_count: int, *extra_columns: str
    ) -> DataFrame:
        """Assemble features and repartition ``train`` for repeated fits on all or some of its rows.

        Fitting scans the data several times, so decimals are converted to doubles and vectors once.
        """
        label = col(self.target).cast("double")
        selected = train.select("household_key", *FEATURES, label, *extra_columns)
        assembled = _create_assembler().transform(selected).drop(*FEATURES)
        return repartition_for_training(
            assembled, row_count, self.settings.rows_per_task
        )

    def fit_laid_out(self, train: DataFrame) -> PipelineModel:
        """Fit the model on rows prepared by :meth:`lay_out`."""
        fitted = Pipeline(stages=self._stages()).fit(train)
        return PipelineModel([_create_assembler(), *fitted.stages])

    def predict(self, model: PipelineModel | None, households: DataFrame) -> DataFrame:
        """Add the prediction columns, which are null if ``model`` is None (no training data)."""
        if model is None:
            return households.withColumns(
                {n: lit(None).cast(t) for n, t in self.outputs.items()}
            )
        return self._apply(model, households)

    def describe(self, split: DataFrame) -> DataFrame:
        """Return a one-row summary of the experiment setup."""
        return splits.experiment_summary(
            split, self.task, self.target, self.settings.seed
        )

    def _tree_options(self) -> dict:
        return {
            "labelCol": self.target,
            "maxIter": self.settings.trees,
            "maxDepth": self.settings.depth,
            "maxBins": self.settings.bins,
            "seed": self.settings.seed,
        }


class SpendLearner(Learner):
    """Squared-error regression of spend within the horizon on standardised features."""

    name = SPEND_MODEL
    task = "regression"
    target = SPEND_TARGET
    strata = ()
    count_columns = ("household_count", "actual_sales")
    metric_columns = metrics.REGRESSION_METRICS
    loss_name = "mae"
    outputs = {"predicted_spend": "double"}

    def split(self, households: DataFrame) -> DataFrame:
        return splits.train_test_split(
            households, self.settings.train_share, self.settings.seed
        )

    def _apply(self, model: PipelineModel, households: DataFrame) -> DataFrame:
        return model.transform(households).drop("_features", "_scaled")

    def measure(self, predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return metrics.regression_metrics(predictions, by)

    def loss(self) -> Column:
        # Squared error would let a few outliers (shared cards) dominate model comparison.
        return F.abs(col(self.target) - col("predicted_spend"))

    def loss_by_trees(self, model: PipelineModel, households: DataFrame) -> list[float]:
        *feature_stages, gbt = model.stages
        prepared = PipelineModel(feature_stages).transform(households)
        return [
            math.sqrt(mse) for mse in gbt.evaluateEachIteration(prepared, "squared")
        ]

    def _stages(self) -> list:
        # MLlib's gradient is twice the residual, so halve the step size to match the learning rate.
        gbt = GBTRegressor(
            stepSize=self.settings.learning_rate / 2, **self._tree_options()
        )
        return [
            StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True),
            gbt.setFeaturesCol("_scaled").setPredictionCol("predicted_spend"),
        ]


class PurchaseLearner(Learner):
    """Classification of whether a household buys within the horizon, explained in log-odds."""

    name = PURCHASE_MODEL
    task = "classification"
    target = PURCHASE_TARGET
    strata = (PURCHASE_TARGET,)
    count_columns = ("household_count", "buyers")
    metric_columns = metrics.CLASSIFICATION_METRICS
    loss_name = "log_loss"
    outputs = {
        "log_odds": "double",
        "purchase_probability": "double",
        "no_purchase_probability": "double",
        "predicted_flag": "int",
    }

    def split(self, households: DataFrame) -> DataFrame:
        train_share = self.settings.train_share
        seed = self.settings.seed
        return materialize(
            splits.stratified_split(households, self.target, train_share, seed)
        )

    def _apply(self, model: PipelineModel, households: DataFrame) -> DataFrame:
        probability = logistic(col("log_odds"))
        return (
            model.transform(households)
            .withColumn(
                "log_odds", LOG_ODDS_PER_MARGIN * vector_to_array("_margins")[1]
            )
            .withColumns(
                {
                    "purchase_probability": probability,
                    "no_purchase_probability": 1 - probability,
                    "predicted_flag": (probability > 0.5).cast("int"),
                }
            )
            .drop("_features", "_margins")
        )

    def measure(self, predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return metrics.classification_metrics(predictions, by)

    def loss(self) -> Column:
        return softplus(col("log_odds")) - col(self.target) * col("log_odds")

    def loss_by_trees(self, model: PipelineModel, households: DataFrame) -> list[float]:
        *feature_stages, gbt = model.stages
        prepared = PipelineModel(feature_stages).transform(households)
        # MLlib reports the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in gbt.evaluateEachIteration(prepared)]

    def _stages(self) -> list:
        gbt = GBTClassifier(
            stepSize=self.settings.learning_rate, **self._tree_options()
        )
        gbt.setFeaturesCol("_features").setRawPredictionCol("_margins")
        return [gbt.setProbabilityCol("").setPredictionCol("")]


def create_learners(settings: LearningSettings) -> tuple[SpendLearner, PurchaseLearner]:
    """Create the spend and purchase learners with the same settings."""
    return SpendLearner(settings), PurchaseLearner(settings)


def _create_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
