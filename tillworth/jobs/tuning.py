"""Tune hyperparameters for the spend and purchase models, and save the best models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworth.models.boosting import create_learners
from tillworth.models.export import export_trees
from tillworth.models.selection import DEPTHS, TREE_COUNTS, tune_tree_hyperparameters
from tillworth.operators.features import build_training_table
from tillworth.session import map_concurrently
from tillworth.settings import LearningSettings
from tillworth.sources.outputs import write_outputs


def run_tuning_job(
    lines: DataFrame,
    output_path: str,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    settings: LearningSettings = LearningSettings(),
) -> DataFrame:
    """Write and return ``candidates``; also write the best models' ``settings`` and ``model_trees``."""
    spark = lines.sparkSession
    training_df = build_training_table(lines)
    learners = create_learners(settings)
    spend, purchase = selections = map_concurrently(
        spark,
        lambda learner: tune_tree_hyperparameters(
            learner, learner.split(training_df), tree_counts, depths
        ),
        learners,
    )
    candidates = spend.comparison.unionByName(purchase.comparison).coalesce(1)
    best_models = {
        learner.name: selection.model
        for learner, selection in zip(learners, selections)
    }
    tables = {
        "candidates": candidates,
        "settings": candidates.where("candidate_rank = 1")[
            "model_name", "tree_count", "max_depth"
        ],
        "model_trees": export_trees(spark, best_models),
    }
    write_outputs(spark, output_path, tables)
    return candidates
