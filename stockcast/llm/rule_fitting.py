"""Fit a sparse rule ensemble to a bounded sample (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Lasso logistic regression then selects a small subset of the rules and fits their weights.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_THRESHOLDS_PER_STATISTIC = 63
_MIN_LEAF_ROWS = 2
_MIN_LEAF_SHARE = 0.002
_LEARNING_RATE = 0.1
_SUBSAMPLE = 0.7
_NEWTON_STEPS = 25
_MAX_DESCENT_ITERATIONS = 100
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A threshold test on the feature at index ``statistic``: ``>`` if ``above``, otherwise ``<=``."""

    statistic: int
    above: bool
    threshold: float


Path = tuple[Condition, ...]


def fit_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, penalty: float
) -> tuple[float, dict[Path, float]]:
    """Fit on a feature matrix with one row per label; return the intercept and the rules with nonzero weight.

    With empty or single-class labels, there are no rules and the intercept is the smoothed log odds.
    """
    log_odds = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return log_odds, {}
    paths = _deduplicate_rules(
        sorted(set(generate_tree_paths(features, labels, n_trees, depth))), features
    )
    design_matrix = np.column_stack(
        [np.ones(len(labels), bool), *(evaluate_rule(path, features) for path in paths)]
    )
    weights = fit_lasso_logistic(design_matrix, labels, penalty)
    return float(weights[0]), {
        path: float(weight) for path, weight in zip(paths, weights[1:]) if weight
    }


def evaluate_rule(path: Path, features: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [
            (features[:, column] > threshold) == above
            for column, above, threshold in path
        ]
    )


def generate_tree_paths(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> Iterator[Path]:
    """Fit boosted regression trees with row and feature subsampling, yielding the path to each non-root node."""
    rng = np.random.default_rng(0)
    bin_edges = [_compute_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    residuals = labels - labels.mean()
    min_leaf_rows = max(_MIN_LEAF_ROWS, int(_MIN_LEAF_SHARE * len(labels)))

    def sample_indices(count: int) -> np.ndarray:
        return rng.permutation(count)[: int(np.ceil(_SUBSAMPLE * count))]

    for _ in range(n_trees):
        columns = sample_indices(len(bin_edges))
        nodes = [((), sample_indices(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _find_best_split(bins[rows], residuals[rows], columns, min_leaf_rows)
                if len(path) < depth
                else None
            )
            if split is not None:
                column, split_bin = split
                is_above = bins[rows, column] > split_bin
                values = features[rows, column]
                threshold = float(values[~is_above].max() + values[is_above].min()) / 2
                for side in (False, True):
                    nodes.append(
                        (
                            tuple(sorted((*path, Condition(column, side, threshold)))),
                            rows[is_above == side],
                        )
                    )
                    yield nodes[-1][0]
            elif path:
                residuals[evaluate_rule(path, features)] -= (
                    _LEARNING_RATE * residuals[rows].mean()
                )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus an L1 ``penalty`` on all weights except the first (the intercept).

    Each Newton step solves a quadratic approximation by coordinate descent, with a backtracking line search.
    Identical rows of the design matrix are aggregated first, which greatly reduces the row count.
    """
    _, unique_indices, group_ids = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    unique_rows = design_matrix[unique_indices].astype(float)
    sample_weights = np.bincount(group_ids.ravel()) / len(labels)
    positive_weights = np.bincount(group_ids.ravel(), labels) / len(labels)
    penalties = np.r_[0.0, np.full(unique_rows.shape[1] - 1, penalty)]

    def objective(weights: np.ndarray) -> float:
        logits = unique_rows @ weights
        return (
            sample_weights @ np.logaddexp(0, logits)
            - positive_weights @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(unique_rows.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-(unique_rows @ weights)))
        gradient = unique_rows.T @ (sample_weights * probabilities - positive_weights)
        hessian = unique_rows.T @ (
            unique_rows
            * (sample_weights * np.maximum(probabilities * (1 - probabilities), 1e-5))[
                :, None
            ]
        )
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while (
            objective(weights + step) > objective(weights)
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    initial_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = initial_gradient.copy()
    for _ in range(_MAX_DESCENT_ITERATIONS):
        previous_weights = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            linear_term = hessian[index, index] * weights[index] - gradient[index]
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalties[index], 0.0)
                / hessian[index, index]
            )
            gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - previous_weights).max() <= _TOLERANCE:
            break
    return weights


def _compute_thresholds(column: np.ndarray) -> np.ndarray:
    return np.unique(
        np.quantile(
            column, np.linspace(0, 1, _THRESHOLDS_PER_STATISTIC, endpoint=False)
        )
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, columns: np.ndarray, min_leaf_rows: int
) -> tuple[int, int] | None:
    """Return the feature index and last left-hand bin of the split that most reduces squared error, if any."""
    best_split = None
    best_gain = 1e-9
    centred_residuals = residuals - residuals.mean()
    for column in columns:
        left_counts = np.cumsum(np.bincount(bins[:, column]))
        left_sums = np.cumsum(np.bincount(bins[:, column], centred_residuals))
        right_counts = len(residuals) - left_counts
        gains = np.where(
            np.minimum(left_counts, right_counts) >= min_leaf_rows,
            left_sums**2 / np.maximum(left_counts * right_counts, 1),
            0,
        )
        if gains.max() * len(residuals) > best_gain:
            best_split = (int(column), int(gains.argmax()))
            best_gain = gains.max() * len(residuals)
    return best_split


def _deduplicate_rules(paths: list[Path], features: np.ndarray) -> list[Path]:
    """Deduplicate rules that split the sample identically, keeping the one with the fewest conditions."""
    paths_by_split: dict[bytes, Path] = {}
    for path in sorted(paths, key=len):
        matches = evaluate_rule(path, features)
        paths_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), path)
    return list(paths_by_split.values())
