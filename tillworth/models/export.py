"""Export fitted MLlib pipelines as trees on unscaled features, matching the supplied ensembles."""

import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, Row, SparkSession

from tillworth.operators.features import FEATURES
from tillworth.reporting import create_small_dataframe
from tillworth.scratch import temporary_folder
from tillworth.session import map_concurrently
from tillworth.sources.warehouse import SCHEMAS

# The margin (sum of leaf values) of MLlib's GBT classifier is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0


def export_trees(
    spark: SparkSession, models: Mapping[str, PipelineModel | None]
) -> DataFrame:
    """Build a ``model_trees`` table whose leaf values sum to each model's spend or log-odds."""
    fitted = [(name, model) for name, model in models.items() if model is not None]
    ensembles = map_concurrently(
        spark, lambda item: _extract_trees(spark, item[1]), fitted
    )
    trees = [
        (name, nodes)
        for (name, _), ensemble in zip(fitted, ensembles)
        for nodes in ensemble
    ]
    rows = [(tree_id, *tree) for tree_id, tree in enumerate(trees)]
    return create_small_dataframe(spark, rows, SCHEMAS["model_trees"]).coalesce(1)


def _extract_trees(spark: SparkSession, model: PipelineModel) -> list[list[dict]]:
    gbt_model = model.stages[-1]
    # Per-node training row counts are only available from the saved model.
    with temporary_folder(spark, "trees") as temp_dir:
        gbt_model.save(temp_dir)
        node_rows = spark.read.parquet(f"{temp_dir}/data").collect()
    scale = (
        LOG_ODDS_PER_MARGIN if isinstance(gbt_model, GBTClassificationModel) else 1.0
    )
    weights = gbt_model.treeWeights
    scaling_params = _get_scaling_params(model)
    trees = [[] for _ in weights]
    for tree_id, node in sorted(node_rows, key=lambda row: row.nodeData.id):
        if node.leftChild < 0:
            node_fields = {"leaf_value": scale * weights[tree_id] * node.prediction}
        else:
            node_fields = _export_split(node, *scaling_params[node.split.featureIndex])
        trees[tree_id].append(node_fields | {"cover": node.rawCount})
    return trees


def _get_scaling_params(model: PipelineModel) -> list[tuple[float, float]]:
    """Return ``(shift, factor)`` per feature, where ``scaled = (value - shift) * factor``."""
    for stage in model.stages:
        if isinstance(stage, StandardScalerModel):
            feature_stats = zip(
                stage.mean.toArray().tolist(), stage.std.toArray().tolist()
            )
            return [(mean, 1 / std if std else 0.0) for mean, std in feature_stats]
    return [(0.0, 1.0)] * len(FEATURES)


def _export_split(node: Row, shift: float, factor: float) -> dict:
    return {
        "feature": FEATURES[node.split.featureIndex],
        "threshold": _unscale_threshold(
            node.split.leftCategoriesOrThreshold[0], shift, factor
        ),
        "left_child": node.leftChild,
        "right_child": node.rightChild,
    }


def _unscale_threshold(threshold: float, shift: float, factor: float) -> float:
    """Return the smallest unscaled value that MLlib routes to the right child.

    Count features often equal a threshold, so rounding error from inverting the scaling could send
    them down the wrong branch. Bisection finds the exact double at which MLlib's comparison flips.
    """
    estimate = threshold / factor + shift
    tolerance = 64 * math.ulp(abs(estimate) + abs(shift))
    low = estimate - tolerance
    high = estimate + tolerance
    while (mid := (low + high) / 2) not in (low, high):
        if (mid - shift) * factor <= threshold:
            low = mid
        else:
            high = mid
    return high
