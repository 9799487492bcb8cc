"""Gradient-boosted trees that train on a small table of aggregated examples and compile to a Spark SQL expression.

Training uses Newton boosting on the logistic loss (Chen and Guestrin, KDD 2016). The compiled model scores
candidates within their document's row; a model that needs one row per candidate would require shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1


class SplitNode(NamedTuple):
    """A split that routes a row to ``low`` if its feature is at most ``limit``, else to ``high``. Leaves are floats."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[SplitNode | float]:
    """Fit trees whose outputs sum to log odds.

    Row i represents ``counts[i]`` examples, of which ``positives[i]`` are positive.
    """
    splits = [
        (feature, int(threshold))
        for feature, values in enumerate(features.T)
        for threshold in np.unique(values)
    ]
    left_masks = np.array(
        [features[:, feature] <= threshold for feature, threshold in splits], np.float64
    ).T

    def build_tree(
        rows: np.ndarray, grad_hess: np.ndarray, depth: int
    ) -> SplitNode | float:
        node_sums = grad_hess[rows].sum(axis=0)
        if depth:
            left_sums = left_masks[rows].T @ grad_hess[rows]
            gains = (
                _structure_score(left_sums)
                + _structure_score(node_sums - left_sums)
                - _structure_score(node_sums)
            )
            best = int(gains.round(6).argmax())
            if gains[best] > _MIN_SPLIT_GAIN:
                is_left = left_masks[rows, best] > 0
                return SplitNode(
                    *splits[best],
                    *(
                        build_tree(rows[mask], grad_hess, depth - 1)
                        for mask in (is_left, ~is_left)
                    ),
                )
        return round(
            float(learning_rate * node_sums[0] / (node_sums[1] + _L2_PENALTY)), 6
        )

    trees, log_odds = [], np.zeros(len(features))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        grad_hess = np.column_stack(
            [positives - counts * probs, counts * probs * (1 - probs)]
        )
        trees.append(build_tree(np.arange(len(features)), grad_hess, max_depth))
        log_odds += predict_margins(trees[-1:], features)
    return trees


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def predict_margins(
    trees: Sequence[SplitNode | float], features: np.ndarray
) -> np.ndarray:
    """Return the sum of the tree outputs for each row of ``features``."""

    def predict_node(node: SplitNode | float):
        if not isinstance(node, SplitNode):
            return node
        return np.where(
            features[:, node.feature] <= node.limit,
            predict_node(node.low),
            predict_node(node.high),
        )

    return sum(map(predict_node, trees), np.zeros(len(features)))


def build_margin_sql(
    trees: Sequence[SplitNode | float], feature_exprs: Sequence[str]
) -> str:
    """Build a SQL expression that sums the tree outputs over the given feature expressions."""

    def to_sql(node: SplitNode | float) -> str:
        if not isinstance(node, SplitNode):
            return f"{node!r}D"
        return f"IF({feature_exprs[node.feature]} <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"

    if len(trees) == 1:
        return to_sql(trees[0])
    mid = len(trees) // 2
    return f"({build_margin_sql(trees[:mid], feature_exprs)} + {build_margin_sql(trees[mid:], feature_exprs)})"


def fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins, weakly regularized towards 1 and 0."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + (coefs - prior) @ (coefs - prior) / 2
        )

    coefs = prior
    for _ in range(25):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (counts * probs - positives) + coefs - prior
        step = np.linalg.solve(
            (design.T * counts * probs * (1 - probs)) @ design + np.eye(2), gradient
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def find_best_threshold(
    probs: np.ndarray, positives: np.ndarray, counts: np.ndarray, recall_weight: float
) -> float:
    """Return the probability threshold that maximizes the F-score, breaking ties by proximity to 0.5."""
    thresholds = np.array(
        sorted(np.arange(5, 100, 5) / 100, key=lambda threshold: abs(threshold - 0.5))
    )
    predictions = probs >= thresholds[:, None]
    scores = (
        predictions
        @ positives
        / np.maximum(recall_weight**2 * positives.sum() + predictions @ counts, 1)
    )
    return float(thresholds[scores.argmax()])
