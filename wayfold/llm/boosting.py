"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame functions.

Features are small integers, so each value is its own histogram bin. Each tree level needs one aggregation of the
gradients by node, feature and value. Only those sums are collected to the driver to find the best splits. The
trained model is a sum of nested conditional expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

MAX_FEATURE_VALUE = 255

_L2_PENALTY = 1.0
_MIN_GAIN = 1.0

Histogram = dict[int, tuple[float, float]]


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node `n` routes a row to `2n` if `feature <= threshold`, else to `2n + 1`."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_exprs: dict[int, str], node: int = 1) -> str:
        """Build SQL that evaluates to the `leaf_exprs` entry for a row's leaf, or null if there is no entry."""
        if node not in self.splits:
            return leaf_exprs.get(node, "NULL")
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self.sql(leaf_exprs, 2 * node)}, {self.sql(leaf_exprs, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts a row's log-odds as `base` plus the sum of its leaf values."""

    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of label 1. The input must contain the feature columns."""
        tree_exprs = [
            tree.sql({node: f"{value!r}D" for node, value in tree.values.items()})
            for tree in self.trees
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.base!r}D", *tree_exprs]))))


def fit_trees(
    train_df: DataFrame,
    features: Sequence[str],
    trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Minimize logistic loss for a 0/1 `label` on materialized data with features from 0 to `MAX_FEATURE_VALUE`.

    Boosting stops early when no split reaches the minimum gain. With empty input, the model predicts 0.5.
    """
    positives, count = train_df.selectExpr("count_if(label = 1)", "count(*)").first()
    model = BoostedTrees(math.log((positives + 1) / (count - positives + 1)))
    for _ in range(trees):
        tree = _grow_tree(
            train_df.withColumn("chance", model.probability()),
            features,
            depth,
            learning_rate,
        )
        if not tree.splits:
            break
        model = BoostedTrees(model.base, (*model.trees, tree))
    return model


def _grow_tree(
    scored_df: DataFrame, features: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    tree, frontier = Tree(), [1]
    while frontier and frontier[0] < 2**depth:
        assigned_df = scored_df.withColumn(
            "node", expr(tree.sql({node: str(node) for node in frontier}))
        )
        frontier = []
        for node, histograms in sorted(
            _build_histograms(assigned_df, features).items()
        ):
            candidate_splits = [
                (*_find_best_split(histograms[feature]), feature)
                for feature in features
            ]
            gain, threshold, child_sums, feature = max(
                candidate_splits, key=lambda split: split[0]
            )
            if gain >= _MIN_GAIN:
                tree.splits[node] = feature, threshold
                for child, (residual, hessian) in enumerate(child_sums, 2 * node):
                    tree.values[child] = (
                        learning_rate * residual / (hessian + _L2_PENALTY)
                    )
                    frontier.append(child)
    return tree


def _build_histograms(
    assigned_df: DataFrame, features: Sequence[str]
) -> dict[int, dict[str, Histogram]]:
    """Sum residuals and Hessians by node, feature and bin, in fixed point (1e-6) so row order has no effect."""
    gradients_df = assigned_df.filter("node IS NOT NULL").selectExpr(
        "node",
        "bigint(1e6 * (label - chance)) AS residual",
        "bigint(1e6 * chance * (1 - chance)) AS curvature",
        f"array({', '.join(features)}) AS bins",
    )
    binned_df = gradients_df.selectExpr(
        "node", "residual", "curvature", "posexplode(bins) AS (feature, bin)"
    )
    histograms = defaultdict(lambda: defaultdict(dict))
    for node, feature, value, *sums in (
        binned_df.groupBy("node", "feature", "bin")
        .sum("residual", "curvature")
        .collect()
    ):
        histograms[node][features[feature]][value] = sums[0] / 1e6, sums[1] / 1e6
    return histograms


def _find_best_split(histogram: Histogram) -> tuple[float, int, tuple]:
    """Return the best split's gain, its threshold, and the residual and Hessian sums of each child."""

    def score_leaf(residual: float, hessian: float) -> float:
        return residual**2 / (hessian + _L2_PENALTY)

    bins = sorted(histogram.items())
    total = sum(sums[0] for _, sums in bins), sum(sums[1] for _, sums in bins)
    best, left = (0.0, 0, ()), (0.0, 0.0)
    for (value, (residual, hessian)), (next_value, _) in zip(bins, bins[1:]):
        left = left[0] + residual, left[1] + hessian
        right = total[0] - left[0], total[1] - left[1]
        gain = score_leaf(*left) + score_leaf(*right) - score_leaf(*total)
        if gain > best[0]:
            best = gain, (value + next_value) // 2, (left, right)
    return best
