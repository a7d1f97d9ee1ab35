"""Brute-force reference implementation of Shapley values that evaluates every feature coalition."""

import math
from itertools import combinations

import numpy as np

from tillworth.models.trees import Node
from tillworth.operators.features import FEATURES


def coalition_value(tree, node: Node, coalition: frozenset, features: np.ndarray):
    if node.feature is None:
        return node.value
    children = tree[node.left], tree[node.right]
    left, right = (
        coalition_value(tree, child, coalition, features) for child in children
    )
    if node.feature in coalition:
        return np.where(features[node.feature] < node.threshold, left, right)
    return (left * children[0].cover + right * children[1].cover) / node.cover


def compute_reference_shapley(trees, features: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the base value (empty coalition) and Shapley values shaped (households, features)."""
    players = range(len(features))
    coalitions = [
        frozenset(c) for n in range(len(players) + 1) for c in combinations(players, n)
    ]
    payoffs = {
        coalition: sum(coalition_value(t, t[0], coalition, features) for t in trees)
        for coalition in coalitions
    }
    shapley_values = np.zeros(features.shape)
    for coalition in coalitions:
        for player in set(players) - coalition:
            weight = 1 / (len(players) * math.comb(len(players) - 1, len(coalition)))
            shapley_values[player] += weight * (
                payoffs[coalition | {player}] - payoffs[coalition]
            )
    return payoffs[frozenset()], shapley_values.T


def pivot_explanation(explanation, column: str) -> np.ndarray:
    """Pivot one explanation column into an array shaped (households, features)."""
    pivoted = explanation.pivot(index="household_key", columns="feature", values=column)
    return pivoted[list(FEATURES)].to_numpy()
