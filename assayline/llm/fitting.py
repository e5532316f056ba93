"""An L-BFGS optimiser and a decision tree for fitting small models to bounded training samples."""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LBFGS_HISTORY_SIZE = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return (1 + np.tanh(log_odds / 2)) / 2


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    l2_penalty: float,
    max_iter: int = 80,
) -> np.ndarray:
    """Return the weights that minimise a convex loss with L2 regularisation.

    ``loss_fn`` returns the loss and its gradient. Uses L-BFGS with zero initialisation and a backtracking line search.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        return (
            loss + l2_penalty * (weights @ weights) / 2,
            gradient + l2_penalty * weights,
        )

    weights, history = np.zeros(n_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        if -(gradient @ step) <= 1e-7 * max(loss, 1):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction


@dataclass(frozen=True)
class Split:
    """An internal node of a decision tree with boolean leaves."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_decision_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf_size: int,
    first: Sequence[str] = (),
) -> Tree:
    """Fit a decision tree by minimising Gini impurity, subject to ``max_depth`` and ``min_leaf_size``.

    Features listed in ``first`` take priority whenever splitting on them reduces impurity. Tied or empty leaves
    predict false.
    """
    feature_sets = (
        ({name: features[name] for name in first}, features)
        if max_depth and len(labels)
        else ()
    )
    best_split = next(
        filter(
            None,
            (
                _find_best_split(subset, labels, min_leaf_size)
                for subset in feature_sets
            ),
        ),
        None,
    )
    if best_split is None:
        return bool(2 * labels.sum() > len(labels))
    is_left = features[best_split[0]] <= best_split[1]
    left, right = (
        fit_decision_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf_size,
            first,
        )
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(*best_split, left, right)


def _find_best_split(
    features: Mapping[str, np.ndarray], labels: np.ndarray, min_leaf_size: int
) -> tuple[str, float] | None:
    best_split = None
    min_impurity = _gini_impurity(labels.sum(), len(labels))
    for name, values in features.items():
        unique_values, inverse = np.unique(values, return_inverse=True)
        n_left = np.bincount(inverse).cumsum()[:-1]
        n_left_pos = np.bincount(inverse, labels).cumsum()[:-1]
        impurity = _gini_impurity(n_left_pos, n_left) + _gini_impurity(
            labels.sum() - n_left_pos, len(labels) - n_left
        )
        impurity[np.minimum(n_left, len(labels) - n_left) < min_leaf_size] = np.inf
        if impurity.min(initial=np.inf) < min_impurity - 1e-9:
            idx = impurity.argmin()
            best_split = (name, float(unique_values[idx : idx + 2].mean()))
            min_impurity = impurity[idx]
    return best_split


def _gini_impurity(n_pos: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    return n_pos * (n_rows - n_pos) / n_rows


def predict_with_tree(tree: Tree, features: Column) -> Column:
    """Compile the tree into a CASE expression over a struct of features."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return F.when(is_left, predict_with_tree(tree.at_most, features)).otherwise(
        predict_with_tree(tree.above, features)
    )
