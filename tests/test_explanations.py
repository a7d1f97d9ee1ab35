"""Test Shapley attributions against a brute-force reference over all feature subsets."""

import math
import random

import numpy as np
import pytest

from tests.made_up import random_tree
from tests.shapley_by_definition import compute_reference_shapley, pivot_explanation
from tests.support import assert_same_rows
from tillworth.models import ensembles
from tillworth.models.trees import TreeExplainer, Node, expected_value, predict
from tillworth.plans import scoring
from tillworth.reporting import create_small_dataframe
from tillworth.sources.warehouse import SCHEMAS, read_table


@pytest.mark.parametrize("warehouse", ["sample_dir", "dirty_dir"])
def test_pretrained_ensemble_attributions_match_reference(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    [models] = ensembles.read_ensembles(read_table(spark, data_dir, "model_trees"))
    attributions = scoring.shapley_attributions(spark, data_dir).toPandas()
    assert set(attributions.model_name) == {"spend", "purchase"}
    for name, rows in attributions.groupby("model_name"):
        features = pivot_explanation(rows, "feature_value").T
        base, expected = compute_reference_shapley(models[name], features)
        np.testing.assert_allclose(rows.base_value, base)
        np.testing.assert_allclose(
            pivot_explanation(rows, "attribution"), expected, atol=1e-10
        )
        np.testing.assert_allclose(
            base + expected.sum(1), predict(models[name], features)
        )


def test_importance_ranks_features_and_unused_feature_has_null_direction(
    spark, dirty_dir
):
    attributions = scoring.shapley_attributions(spark, dirty_dir).toPandas()
    importance = scoring.feature_importance(spark, dirty_dir).toPandas()
    for row in importance.itertuples():
        rows = attributions.groupby(["model_name", "feature"]).get_group(
            (row.model_name, row.feature)
        )
        assert row.mean_abs_attribution == pytest.approx(rows.attribution.abs().mean())
        if np.ptp(rows.attribution) < 1e-9:
            assert math.isnan(row.direction)
        else:
            assert row.direction == pytest.approx(
                rows.attribution.corr(rows.feature_value)
            )
    for _, rows in importance.sort_values("importance_rank").groupby("model_name"):
        assert list(rows.importance_rank) == [1, 2, 3, 4, 5, 6, 7]
        assert rows.mean_abs_attribution.is_monotonic_decreasing
        assert (
            rows.set_index("feature").mean_abs_attribution["sales_value_last_2weeks"]
            == 0
        )


def test_explainer_handles_repeated_features_in_decision_path():
    tree = []
    for level in range(14):
        next_node, leaf = 2 * level + 2, 2 * level + 1
        tree.append(
            Node(level % 7, 2.0 - level // 7, next_node, leaf, 15 - level, None)
        )
        tree.append(Node(None, None, None, None, 1, float(level)))
    tree.append(Node(None, None, None, None, 1, 100.0))
    features = np.random.default_rng(3).choice([0.0, 0.0, 0.0, 1.0, 2.0], size=(7, 200))
    base, expected = compute_reference_shapley([tree], features)
    assert expected_value([tree]) == pytest.approx(base)
    np.testing.assert_allclose(
        TreeExplainer([tree]).attributions(features), expected, atol=1e-10
    )


def test_empty_warehouse_returns_no_explanations(spark, empty_dir):
    assert scoring.shapley_attributions(spark, empty_dir).collect() == []
    assert scoring.feature_importance(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query", [scoring.score_households, scoring.shapley_attributions]
)
def test_chunked_ensembles_match_unchunked_results(
    spark, dirty_dir, monkeypatch, query
):
    unchunked_rows = query(spark, dirty_dir).collect()
    monkeypatch.setattr(ensembles, "NODES_PER_PORTION", 30)
    assert (
        len(list(ensembles.read_ensembles(read_table(spark, dirty_dir, "model_trees"))))
        > 2
    )
    assert_same_rows(query(spark, dirty_dir), unchunked_rows)


def test_rejects_tree_with_unknown_feature(spark):
    nodes = random_tree(random.Random(0), 2)
    nodes[0]["feature"] = "shoe_size"
    model_trees = create_small_dataframe(
        spark, [(1, "spend", nodes)], SCHEMAS["model_trees"]
    )
    with pytest.raises(ValueError, match="shoe_size"):
        list(ensembles.read_ensembles(model_trees))
