"""SHAP values and permutation feature importance for a forest, computed on a batch of rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from stationcast.models.forest import Forest, blocks, take_unchecked

LEAVES_PER_BATCH = 64
PATHS_PER_BATCH = 16 * LEAVES_PER_BATCH


def _get_leaf_conditions(
    forest: Forest, leaves: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per leaf and feature, the interval (low, high] that leads to the leaf and its fraction of cover."""
    low, high, cover_fraction = (
        np.full((len(leaves), num_features), initial)
        for initial in (-np.inf, np.inf, 1.0)
    )
    leaf_idx, node = np.arange(len(leaves)), leaves
    while (has_parent := node >= forest.tree_count).any():
        leaf_idx = leaf_idx[has_parent]
        node = node[has_parent]
        parent = forest.parent(node)
        idx = (leaf_idx, forest.column[parent])
        left = forest.left[parent]
        threshold = forest.threshold[parent]
        low[idx] = np.maximum(low[idx], np.where(node == left, -np.inf, threshold))
        high[idx] = np.minimum(high[idx], np.where(node == left, threshold, np.inf))
        cover_fraction[idx] *= forest.cover[node] / (
            forest.cover[left] + forest.cover[left + 1]
        )
        node = parent
    return low, high, cover_fraction


def _iter_leaf_paths(
    forest: Forest, num_features: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of leaves: their outputs, their path features, and those features' ``_get_leaf_conditions``."""
    all_leaves = np.flatnonzero(~forest.is_split)
    for outer_slice in blocks(len(all_leaves), 1, PATHS_PER_BATCH):
        leaves = all_leaves[outer_slice]
        low, high, cover_fraction = _get_leaf_conditions(forest, leaves, num_features)
        path_lengths = np.maximum(1, np.count_nonzero(cover_fraction < 1, axis=1))
        path = (cover_fraction >= 1).argsort(axis=1, kind="stable")[
            :, : path_lengths.max()
        ]
        arrays = [
            path,
            *(
                np.take_along_axis(array, path, axis=1)[..., None]
                for array in (low, high, cover_fraction)
            ),
        ]
        # Batch paths of similar length together, since each batch is padded to its longest path.
        length_order = path_lengths.argsort(kind="stable")
        for inner_slice in blocks(len(leaves), 1, LEAVES_PER_BATCH):
            batch = length_order[inner_slice]
            yield forest.value[leaves[batch], None, None], *(
                array[batch, : path_lengths[batch[-1]]] for array in arrays
            )


@cache
def _gauss_legendre_quadrature(num_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``num_points`` Gauss-Legendre points on [0, 1] and their weights."""
    points, weights = np.polynomial.legendre.leggauss(num_points)
    return (points + 1) / 2, weights / 2


def compute_shap_values(forest: Forest, x: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the base value and each row's exact path-dependent Shapley values (Lundberg et al., 2020).

    A leaf's contribution to a coalition's value is a product with one factor per feature on its path: 0 or
    1 if the feature is in the coalition, and its cover fraction otherwise. The Shapley value of such a game is
    the integral of a polynomial (Owen, 1972), which a few Gauss-Legendre points evaluate exactly.
    """
    columns = np.ascontiguousarray(np.nan_to_num(x, nan=np.finfo(float).min).T)
    base_value = 0.0
    contributions = np.zeros(columns.shape)
    for output, path, low, high, cover_fraction in _iter_leaf_paths(
        forest, len(columns)
    ):
        base_value += output.ravel() @ cover_fraction.prod(axis=1).ravel()
        feature_indicator = np.zeros((len(columns), path.size))
        feature_indicator[path.ravel(), np.arange(path.size)] = (
            cover_fraction.ravel() < 1
        )

        points, weights = _gauss_legendre_quadrature((path.shape[1] + 1) // 2)
        unmet_factor = cover_fraction * (1 - points)
        met_factor = cover_fraction * (1 - points) + points
        unmet_coef = -output * weights / (1 - points)
        met_coef_delta = (
            output * weights * (1 - cover_fraction) / met_factor - unmet_coef
        )
        log_all_unmet = np.log(unmet_factor).sum(axis=1)[..., None]
        log_ratio = np.log(met_factor / unmet_factor).transpose(0, 2, 1)
        for row_slice in blocks(len(x), path.size):
            values = columns[:, row_slice][path]
            condition_met = ((values > low) & (values <= high)).astype(float)
            product = np.exp(log_ratio @ condition_met + log_all_unmet)
            path_contributions = (
                met_coef_delta @ product * condition_met + unmet_coef @ product
            )
            contributions[
                :, row_slice
            ] += feature_indicator @ path_contributions.reshape(path.size, -1)
    return float(base_value), contributions.T


def _compute_loss(metric: str, errors: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute ``metric`` for each row of errors, expressed as a loss so that lower is better."""
    if metric in ("mae", "mape"):
        return np.mean(
            np.abs(errors) * (1 if metric == "mae" else 100 / (np.abs(y) + 1e-6)),
            axis=-1,
        )
    mse = np.mean(errors**2, axis=-1)
    if metric == "r2":
        # A constant target has no variance to explain, so the loss is 0 for a perfect forecast and 1 otherwise.
        return mse / y.var() if y.var() >= 1e-12 else (mse >= 1e-12).astype(float)
    return np.sqrt(mse) if metric == "rmse" else mse


def run_permutation_trials(
    forest: Forest,
    x: np.ndarray,
    y: np.ndarray,
    num_trials: int,
    rng: np.random.Generator,
    metric: str = "rmse",
) -> tuple[float, np.ndarray]:
    """Return the baseline RMSE and, per feature and trial, how much ``metric`` worsens when it alone is permuted.

    A row's path through a tree can change only from the first node that splits on the permuted
    feature, so each trial resumes traversal from those nodes instead of predicting from the root.
    """
    *path, leaves = forest.walk(x)
    outputs = forest.value[leaves]
    errors = outputs.sum(axis=1) - y
    baseline_rmse = float(np.sqrt(np.mean(errors**2)))
    importances = np.zeros((x.shape[1], num_trials))
    resume_points = []
    for level, node in enumerate(path):
        is_first_split = forest.is_split[node]
        for ancestor in path[:level]:
            is_first_split &= forest.column[ancestor] != forest.column[node]
        resume_points.append(
            (
                np.nonzero(is_first_split)[0] * x.shape[1],
                node[is_first_split],
                outputs[is_first_split],
            )
        )

    for trial in range(num_trials):
        permuted_x = rng.permuted(x, axis=0)
        deltas = np.zeros(x.shape)
        for level, (row_offset, node, original_output) in enumerate(resume_points):
            permuted_idx = row_offset + take_unchecked(forest.column, node)
            permuted_value = take_unchecked(permuted_x, permuted_idx)
            for _ in range(level, forest.depth):
                flat_idx = row_offset + take_unchecked(forest.column, node)
                value = np.where(
                    flat_idx == permuted_idx,
                    permuted_value,
                    take_unchecked(x, flat_idx),
                )
                node = take_unchecked(forest.left, node) + (
                    value > take_unchecked(forest.threshold, node)
                )
            deltas += np.bincount(
                permuted_idx,
                take_unchecked(forest.value, node) - original_output,
                x.size,
            ).reshape(x.shape)
        loss_increase = _compute_loss(metric, errors + deltas.T, y) - _compute_loss(
            metric, errors, y
        )
        importances[:, trial] = np.where(deltas.any(axis=0), loss_increase, 0.0)
    return baseline_rmse, importances
