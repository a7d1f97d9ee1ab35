"""Score households and compute SHAP values from tree ensembles stored as node tables.

Trees are evaluated with NumPy on Arrow batches. As nested ``CASE`` expressions, even a small
ensemble exceeds the JVM's JIT compilation size limit and runs at half the speed.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
    zip_with,
)

from tillworth.functions.special import logistic
from tillworth.functions.statistics import pearson, value_range
from tillworth.models import trees
from tillworth.models.trees import TreeExplainer, Node, Tree, expected_value, predict
from tillworth.operators.features import FEATURES, unpivot_features
from tillworth.scratch import materialize

# Pickle the module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(trees)

Ensembles = Mapping[str, Sequence[Tree]]

SPEND_MODEL = "spend"
PURCHASE_MODEL = "purchase"
ATTRIBUTION_COLUMNS = (
    "model_name",
    "household_key",
    "feature",
    "feature_value",
    "base_value",
    "attribution",
)
# Limits each chunk of trees sent to an executor to about 10 MB serialized.
NODES_PER_PORTION = 200_000
# Attributions with a smaller range are constant up to floating-point error.
MIN_SPREAD = 1e-9


def read_ensembles(model_trees: DataFrame) -> Iterator[Ensembles]:
    """Yield trees grouped by ``model_name``, in chunks small enough to send to every executor."""
    chunk, node_count = defaultdict(list), 0
    for tree in model_trees.toLocalIterator():
        if chunk and node_count + len(tree.nodes) > NODES_PER_PORTION:
            yield dict(chunk)
            chunk, node_count = defaultdict(list), 0
        chunk[tree.model_name].append(
            [_as_node(node, tree.tree_id) for node in tree.nodes]
        )
        node_count += len(tree.nodes)
    yield dict(chunk)


def score_households(households: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Add the predicted spend and the purchase log-odds, probability and predicted label.

    A missing ensemble has a raw score of 0, and Spark prunes any whose output columns are unused.
    Each chunk of trees after the first requires an additional pass over the households.
    """
    output_cols = {SPEND_MODEL: "predicted_spend", PURCHASE_MODEL: "log_odds"}
    scored = households.withColumns(dict.fromkeys(output_cols.values(), lit(0.0)))
    for chunk_index, chunk in enumerate(read_ensembles(model_trees)):
        scored = materialize(scored) if chunk_index else scored
        for name in sorted(chunk.keys() & output_cols.keys()):
            col_name = output_cols[name]
            scored = scored.withColumn(
                col_name, col(col_name) + _sum_leaf_values(chunk[name])
            )
    return scored.withColumns(
        {
            "purchase_probability": logistic(col("log_odds")),
            "predicted_flag": (col("log_odds") > 0).cast("int"),
        }
    )


def shapley_attributions(households: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Compute SHAP values, with one row per model, household and feature.

    ``base_value`` plus a household's attributions equals the model output. Non-feature columns
    are preserved.
    """
    base_values, shap_cols = defaultdict(float), {}
    for chunk_index, chunk in enumerate(read_ensembles(model_trees)):
        households = materialize(households) if chunk_index else households
        for name, ensemble in chunk.items():
            base_values[name] += expected_value(ensemble)
            shap_values = _attributions(ensemble)
            if name in shap_cols:
                shap_values = zip_with(
                    shap_cols[name], shap_values, lambda acc, x: acc + x
                )
            col_name = shap_cols.setdefault(name, f"_parts_{len(shap_cols)}")
            households = households.withColumn(col_name, shap_values)
    model_structs = [
        struct(lit(name), lit(base_values[name]), col(col_name).alias("_parts"))
        for name, col_name in shap_cols.items()
    ]
    schema = (
        "array<struct<model_name: string, base_value: double, _parts: array<double>>>"
    )
    return (
        households.select("*", inline(array(model_structs).cast(schema)))
        .select("*", unpivot_features(attribution=col("_parts")))
        .drop("_parts", *shap_cols.values(), *FEATURES)
    )


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Rank each model's features by mean absolute attribution.

    ``direction`` is the correlation between feature value and attribution. It is positive when
    higher values increase the model output.
    """
    has_variance = (value_range("feature_value") >= MIN_SPREAD) & (
        value_range("attribution") >= MIN_SPREAD
    )
    window = Window.partitionBy("model_name").orderBy(
        desc("mean_abs_attribution"), "feature"
    )
    return (
        attributions.groupBy("model_name", "feature")
        .agg(
            avg(F.abs("attribution")).alias("mean_abs_attribution"),
            when(has_variance, pearson("feature_value", "attribution")).alias(
                "direction"
            ),
        )
        .withColumn("importance_rank", row_number().over(window))
        .select(
            "model_name",
            "feature",
            "mean_abs_attribution",
            "importance_rank",
            "direction",
        )
    )


def _as_node(node: Row, tree_id: int) -> Node:
    if node.feature not in (None, *FEATURES):
        raise ValueError(
            f"tree {tree_id} splits on the unknown feature {node.feature!r}"
        )
    feature_index = None if node.feature is None else FEATURES.index(node.feature)
    children = node.left_child, node.right_child
    return Node(feature_index, node.threshold, *children, node.cover, node.leaf_value)


def _sum_leaf_values(ensemble: Sequence[Tree]) -> Column:
    @arrow_udf("double")
    def leaf_sum(*columns: pa.Array) -> pa.Array:
        features = [column.to_numpy(zero_copy_only=False) for column in columns]
        return pa.array(predict(ensemble, features))

    return leaf_sum(*_feature_columns())


def _attributions(ensemble: Sequence[Tree]) -> Column:
    explainer = TreeExplainer(ensemble)

    @arrow_udf("array<double>")
    def attributions(*columns: pa.Array) -> pa.Array:
        features = [column.to_numpy(zero_copy_only=False) for column in columns]
        values = explainer.attributions(features).ravel()
        return pa.FixedSizeListArray.from_arrays(values, len(features)).cast(
            pa.list_(pa.float64())
        )

    return attributions(*_feature_columns())


def _feature_columns() -> list[Column]:
    return [col(name).cast("double") for name in FEATURES]
