"""Tune tree count and depth by cross-validated grid search on the training set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillworth.models.boosting import Learner
from tillworth.models.experiments import TEST_FOLD, Folds
from tillworth.reporting import create_small_dataframe
from tillworth.session import map_concurrently

TREE_COUNTS = (5, 10, 20)
DEPTHS = (2, 3, 4)
SELECTION_FOLDS = 3

_COMPARISON_SCHEMA = (
    "model_name string, tree_count int, max_depth int, household_count bigint, train_rows bigint, "
    "fold_count int, cv_loss double, candidate_rank int, test_loss double"
)


@dataclass(frozen=True)
class TuningResult:
    """All candidates ranked by loss, and the best model refitted on the full training set."""

    comparison: DataFrame
    model: PipelineModel | None


def tune_tree_hyperparameters(
    learner: Learner,
    split: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    fold_count: int = SELECTION_FOLDS,
) -> TuningResult:
    """Grid-search the given tree counts and depths, plus the learner's own, on the same folds.

    Smaller boosted models are prefixes of the largest one of the same depth, so each depth is
    fitted once per fold. Ties are broken by fewer trees, then lower depth. Only the best candidate
    is evaluated on the test set. The result is empty if there are fewer training rows than folds.
    """
    spark = split.sparkSession
    settings = learner.settings
    tree_counts, depths = sorted({*tree_counts, settings.trees}), sorted(
        {*depths, settings.depth}
    )

    def make_learner(trees: int, depth: int) -> Learner:
        return type(learner)(
            replace(settings, trees=trees, depth=depth, folds=fold_count)
        )

    folds = Folds(make_learner(tree_counts[0], depths[0]), split)
    fold_ids = range(1, fold_count + 1)
    if folds.train_rows < fold_count:
        return TuningResult(create_small_dataframe(spark, [], _COMPARISON_SCHEMA), None)

    def run_trial(depth: int, fold: int) -> list[float]:
        largest = make_learner(tree_counts[-1], depth)
        return largest.loss_by_trees(
            folds.fit_without(fold, largest), folds.households_of(fold)
        )

    # Folds are stratified by class, so a very small dataset can leave one empty.
    trials = [
        (depth, fold) for depth, fold in product(depths, fold_ids) if folds.sizes[fold]
    ]
    curves = map_concurrently(
        spark, lambda trial: run_trial(*trial), trials, folds.fits_at_once
    )

    def mean_loss(trees: int, depth: int) -> float:
        return fmean(
            curve[trees - 1]
            for trial, curve in zip(trials, curves)
            if trial[0] == depth
        )

    candidates = sorted(
        (mean_loss(*params), *params) for params in product(tree_counts, depths)
    )
    best_learner = make_learner(*candidates[0][1:])
    model, test_loss = folds.fit_without(TEST_FOLD, best_learner), None
    if folds.sizes[TEST_FOLD]:
        test_loss = best_learner.loss_by_trees(model, folds.households_of(TEST_FOLD))[
            -1
        ]
    counts = folds.sizes.total(), folds.train_rows, fold_count
    rows = [
        (
            learner.name,
            trees,
            depth,
            *counts,
            loss,
            rank,
            test_loss if rank == 1 else None,
        )
        for rank, (loss, trees, depth) in enumerate(candidates, start=1)
    ]
    return TuningResult(create_small_dataframe(spark, rows, _COMPARISON_SCHEMA), model)
