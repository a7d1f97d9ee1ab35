"""Train and evaluate learners with a train/test split or cross-validation."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from tillworth.models.boosting import Learner, NoTrainingDataError
from tillworth.models.ensembles import shapley_attributions
from tillworth.models.export import export_trees
from tillworth.models.layout import fits_at_once
from tillworth.operators.splits import assign_folds
from tillworth.scratch import materialize
from tillworth.session import map_concurrently

logger = logging.getLogger(__name__)

TEST_FOLD = 0


@dataclass(frozen=True)
class Experiment:
    """A model fitted on the training set, with its predictions for all households.

    If the training set is empty, the model is None and predictions are null.
    """

    learner: Learner
    model: PipelineModel | None
    predictions: DataFrame

    def metrics(self) -> DataFrame:
        """Return one row of metrics each for the training set and the test set."""
        return self.learner.measure(self.predictions, ["is_train"])

    def trees(self) -> DataFrame:
        """Export the model as a ``model_trees`` table."""
        return export_trees(
            self.predictions.sparkSession, {self.learner.name: self.model}
        )

    def attributions(self, test_only: bool = False) -> DataFrame:
        """Compute SHAP values for each household's prediction."""
        households = (
            self.predictions.where(~col("is_train")) if test_only else self.predictions
        )
        return shapley_attributions(households, self.trees())


@dataclass(frozen=True)
class CrossValidationResult:
    """A cross-validation report and the model fitted on the full training set."""

    report: DataFrame
    model: PipelineModel | None


class Folds:
    """Cross-validation folds, with the training set partitioned once and reused by all fits."""

    def __init__(self, learner: Learner, split: DataFrame):
        settings = learner.settings
        self._rows = materialize(
            assign_folds(split, settings.folds, learner.strata, settings.seed)
        )
        self.sizes = Counter(dict(self._rows.groupBy("fold").count().collect()))
        self.train_rows = self.sizes.total() - self.sizes[TEST_FOLD]
        self.fits_at_once = fits_at_once(split.sparkSession, self.train_rows)
        self._train = learner.lay_out(
            self._rows.where("is_train"), self.train_rows, "fold"
        )

    def households_of(self, fold: int) -> DataFrame:
        """Return the held-out households for ``fold``."""
        return self._rows.where(col("fold") == fold)

    def fit_without(self, fold: int, learner: Learner) -> PipelineModel | None:
        """Fit on the training set excluding ``fold``, or return None if no rows remain."""
        if self.train_rows == (0 if fold == TEST_FOLD else self.sizes[fold]):
            return None
        return learner.fit_laid_out(self._train.where(col("fold") != fold))


def fit_on_training_set(learner: Learner, split: DataFrame) -> PipelineModel | None:
    """Fit on the ``is_train`` rows. Log a warning and return None if there are none."""
    try:
        return learner.fit(split.where("is_train"))
    except NoTrainingDataError as error:
        logger.warning("%s", error)
        return None


def run_experiment(
    learner: Learner, split: DataFrame, model: PipelineModel | None = None
) -> Experiment:
    """Score all households with ``model``, fitting one on the ``is_train`` rows if not given."""
    model = model or fit_on_training_set(learner, split)
    return Experiment(learner, model, materialize(learner.predict(model, split)))


def cross_validate(learner: Learner, split: DataFrame) -> CrossValidationResult:
    """Compute per-fold metrics, their ``mean`` and ``std``, and the ``test`` set metrics.

    Each fold is scored by a model fitted on the other folds, and the test set by a model fitted on
    all folds. Fits run concurrently, up to the cluster's capacity. Metrics are null for a fold that
    is empty or leaves no training rows when held out.
    """
    spark = split.sparkSession
    folds = Folds(learner, split)

    def run_fold(fold: int) -> tuple[PipelineModel | None, DataFrame]:
        model = folds.fit_without(fold, learner)
        return model, learner.predict(model, folds.households_of(fold))

    fold_ids = range(learner.settings.folds + 1)
    models, predictions = zip(
        *map_concurrently(spark, run_fold, fold_ids, folds.fits_at_once)
    )
    metrics = learner.measure(
        materialize(reduce(DataFrame.unionByName, predictions)), ["fold"]
    )
    has_model = col("fold").isin([fold for fold in fold_ids if models[fold]])
    metrics = metrics.withColumns(
        {c: when(has_model, col(c)) for c in learner.metric_columns}
    )
    # Keep a row for every fold, since very small datasets can leave some folds empty.
    all_folds = spark.range(len(fold_ids), numPartitions=1).toDF("fold")
    fold_metrics = all_folds.join(metrics, "fold", "left").fillna(
        0, list(learner.count_columns)
    )
    sorted_metrics = materialize(fold_metrics.orderBy(col("fold") == TEST_FOLD, "fold"))
    return CrossValidationResult(
        _with_fold_statistics(sorted_metrics, learner), models[TEST_FOLD]
    )


def _with_fold_statistics(fold_metrics: DataFrame, learner: Learner) -> DataFrame:
    is_test = col("fold") == TEST_FOLD
    fold_label = when(is_test, "test").otherwise(col("fold").cast("string"))
    report = fold_metrics.withColumn("fold", fold_label)
    for name, agg_func in (("mean", avg), ("std", stddev_pop)):
        agg_exprs = [
            agg_func(metric).alias(metric) for metric in learner.metric_columns
        ]
        summary = fold_metrics.where(~is_test).agg(lit(name).alias("fold"), *agg_exprs)
        report = report.unionByName(summary, allowMissingColumns=True)
    return report
