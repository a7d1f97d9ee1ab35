"""Vectorized tree ensemble predictions and SHAP values for a batch of households.

This module is pickled by value and runs inside Spark tasks, so NumPy is its only dependency.
``features`` is always a sequence with one array per feature.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A split node that routes values below ``threshold`` left, or a leaf if ``feature`` is None.

    ``left`` and ``right`` are indices into the tree, with the root at index 0. ``cover`` is the
    number of training rows that reached the node.
    """

    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    cover: float
    value: float | None


Tree = Sequence[Node]


def predict(trees: Sequence[Tree], features: Sequence[np.ndarray]) -> np.ndarray:
    """Return each household's leaf values summed over all trees."""

    def score(tree: Tree, node: Node) -> np.ndarray | float:
        if node.feature is None:
            return node.value
        goes_left = features[node.feature] < node.threshold
        return np.where(
            goes_left, score(tree, tree[node.left]), score(tree, tree[node.right])
        )

    return sum((score(tree, tree[0]) for tree in trees), np.zeros(len(features[0])))


def expected_value(trees: Sequence[Tree]) -> float:
    """Return the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
    leaves = (
        (node, tree[0]) for tree in trees for node in tree if node.feature is None
    )
    return float(sum(leaf.value * leaf.cover / root.cover for leaf, root in leaves))


class TreeExplainer:
    """Compute exact path-dependent SHAP values, following Lundberg et al. (2020).

    A leaf's contribution to each SHAP value depends only on which features satisfy the split
    conditions on its path. Contributions are cached in a lookup table per leaf and reused across
    households.
    """

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees
        self._tables: dict[tuple[int, int], np.ndarray] = {}

    def attributions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return SHAP values as an array of shape (households, features)."""
        shap_values = np.zeros((len(features[0]), len(features)))
        root_mask = np.zeros(
            len(features[0]), np.min_scalar_type(2 ** len(features) - 1)
        )
        for tree_index, tree in enumerate(self._trees):
            for leaf, cover_fractions, mask in _iter_leaf_paths(
                tree, 0, {}, root_mask, features
            ):
                if (tree_index, leaf) not in self._tables:
                    table = _build_leaf_shapley_table(cover_fractions, len(features))
                    self._tables[tree_index, leaf] = tree[leaf].value * table
                shap_values += self._tables[tree_index, leaf].take(mask, axis=0)
        return shap_values


def _iter_leaf_paths(
    tree: Tree,
    node_index: int,
    cover_fractions: dict[int, float],
    mask: np.ndarray,
    features: Sequence[np.ndarray],
) -> Iterator[tuple[int, dict[int, float], np.ndarray]]:
    """Yield the index, cover fractions and bitmask of each leaf under ``node_index``.

    ``cover_fractions`` maps each feature on the path to the fraction of cover that passes its
    splits. Bit i of ``mask`` is set for households that fail a split on the i-th of those features.
    """
    node = tree[node_index]
    if node.feature is None:
        yield node_index, cover_fractions, mask
        return
    goes_left = features[node.feature] < node.threshold
    for child, off_path in ((node.left, ~goes_left), (node.right, goes_left)):
        fraction = (
            cover_fractions.get(node.feature, 1.0) * tree[child].cover / node.cover
        )
        child_fractions = {**cover_fractions, node.feature: fraction}
        bit = mask.dtype.type(1 << list(child_fractions).index(node.feature))
        yield from _iter_leaf_paths(
            tree, child, child_fractions, mask | off_path * bit, features
        )


def _build_leaf_shapley_table(
    cover_fractions: dict[int, float], feature_count: int
) -> np.ndarray:
    """Compute the SHAP values of a leaf with value 1 for every bitmask of off-path features.

    Conditioning on a feature changes its factor from its cover fraction (absent) to 1 or 0
    (present). Its SHAP value is that difference times the product of the other factors, integrated
    as they are all interpolated from absent to present. The product is a polynomial, so
    Gauss-Legendre quadrature with a few points is exact.
    """
    depth = len(cover_fractions)
    absent = np.array(list(cover_fractions.values()))
    present = 1 - (np.arange(2**depth)[:, None] >> np.arange(depth) & 1)
    points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
    factors = absent + (points[:, None, None] + 1) / 2 * (present - absent)
    integrand = factors.prod(axis=2, keepdims=True) / factors
    table = np.zeros((2**depth, feature_count))
    table[:, list(cover_fractions)] = (present - absent) * (
        weights[:, None, None] / 2 * integrand
    ).sum(axis=0)
    return table
