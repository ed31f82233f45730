"""Brute-force reference implementations for verifying the library's optimized algorithms."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from stationcast.schemas import COVARIATES, MAIN_VARIABLES

TARGET = "temperature_celsius"


def load_stored_models(data_dir: str) -> dict[str, list[dict]]:
    models: dict[str, list[dict]] = {}
    for tree in pq.read_table(f"{data_dir}/model_trees.parquet").to_pylist():
        models.setdefault(tree["model"], []).append(tree)
    return models


def _coalition_value(
    nodes: list[dict], row: dict, excluded: frozenset = frozenset(), node_index: int = 0
) -> float:
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if node["feature"] in excluded:
        return (
            sum(
                nodes[child]["cover"] * _coalition_value(nodes, row, excluded, child)
                for child in children
            )
            / node["cover"]
        )
    value = math.nan if node["feature"] == TARGET else row[node["feature"]]
    return _coalition_value(
        nodes, row, excluded, children[bool(value > node["threshold"])]
    )


def predict(trees: list[dict], row: dict) -> float:
    return sum(
        tree["tree_weight"] * _coalition_value(tree["nodes"], row) for tree in trees
    )


def exact_shapley_values(trees: list[dict], row: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all coalitions of each tree's features."""
    values: dict[str, float] = {}
    for tree in trees:
        features = frozenset(node["feature"] for node in tree["nodes"]) - {None, TARGET}
        for feature in features:
            for size in range(len(features)):
                for coalition in combinations(features - {feature}, size):
                    excluded = features - set(coalition)
                    contribution = _coalition_value(
                        tree["nodes"], row, excluded - {feature}
                    ) - _coalition_value(tree["nodes"], row, excluded)
                    weight = tree["tree_weight"] / (
                        len(features) * math.comb(len(features) - 1, size)
                    )
                    values[feature] = values.get(feature, 0.0) + weight * contribution
    return values


def forecast_recursively(series: pd.DataFrame, horizon: int, predict_fn) -> list[float]:
    """Recursively forecast one location's daily series. ``predict_fn`` maps a feature row to a prediction."""
    series = series.sort_values("day")
    history = {name: list(series[name]) for name in (TARGET, *COVARIATES)}
    fixed_covariates = {name: np.mean(history[name][-7:]) for name in COVARIATES}
    for step in range(1, horizon + 1):
        day = series.day.iloc[-1] + timedelta(days=step)
        row = fixed_covariates | {
            "day_of_year": day.timetuple().tm_yday,
            "month": day.month,
            "day_of_week": day.weekday(),
        }
        for name, period in (("day_of_year", 365.25), ("month", 12)):
            angle = math.tau * row[name] / period
            row |= {f"{name}_sin": math.sin(angle), f"{name}_cos": math.cos(angle)}
        for name, values in history.items():
            row |= {
                f"{name}_lag_{lag}": values[-lag] if len(values) >= lag else math.nan
                for lag in (1, 7)
            }
            for window_size in (3, 7):
                std = np.std(values[-window_size:], ddof=1) if len(values) > 1 else 0.0
                row |= {
                    f"{name}_roll_mean_{window_size}": np.mean(values[-window_size:]),
                    f"{name}_roll_std_{window_size}": np.nan_to_num(std),
                }
        for name, value in (fixed_covariates | {TARGET: predict_fn(row)}).items():
            history[name].append(value)
    return history[TARGET][-horizon:]


def neighbours(
    observations: pd.DataFrame, k: int = 20
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point ids, each point's k nearest neighbours as indices into those ids, and their distances."""
    points = observations.dropna(subset=list(MAIN_VARIABLES)).sort_values("obs_id")
    x = points[list(MAIN_VARIABLES)].to_numpy()
    x = (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    k, indices, distances = min(k, len(x) - 1), [], []
    for i, point in enumerate(x):
        distance = np.sqrt(((x - point) ** 2).sum(axis=1))
        distance[i] = np.inf
        candidates = np.flatnonzero(
            distance <= np.partition(distance, k - 1)[k - 1] + 1e-6
        )
        indices.append(
            candidates[np.argsort(distance[candidates].round(9), kind="stable")[:k]]
        )
        distances.append(distance[indices[-1]])
    return points.obs_id.to_numpy(), np.array(indices), np.array(distances)


def local_outlier_scores(
    neighbour_indices: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    density = 1 / (
        1e-10 + np.maximum(distances, distances[:, -1][neighbour_indices]).mean(axis=1)
    )
    return -density[neighbour_indices].mean(axis=1) / density


def isolation_scores(
    x: np.ndarray, num_trees: int, rng: np.random.Generator
) -> np.ndarray:
    def average_path_length(size: int) -> float:
        return 2 * sum(1 / i for i in range(1, size)) - 2 * (size - 1) / size

    def accumulate_path_lengths(
        sample: np.ndarray, row_indices: np.ndarray, depth: int
    ) -> None:
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_columns):
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, column], threshold)],
                row_indices[compare(x[row_indices, column], threshold)],
                depth + 1,
            )

    path_lengths = np.zeros(len(x))
    for _ in range(num_trees):
        accumulate_path_lengths(rng.choice(x, 256, replace=False), np.arange(len(x)), 0)
    return 2 ** (-path_lengths / num_trees / average_path_length(256))


def find_best_split(
    x: np.ndarray, y: np.ndarray, min_samples_leaf: int = 1, l2_penalty: float = 0.0
) -> tuple[float, np.ndarray | None]:
    """Return the highest gain over all split thresholds and the row mask of that split's left child."""

    def leaf_score(values: np.ndarray) -> float:
        return values.sum() ** 2 / (len(values) + l2_penalty)

    left_masks = (
        column <= threshold for column in x.T for threshold in np.unique(column)
    )
    splits = [
        (leaf_score(y[left]) + leaf_score(y[~left]) - leaf_score(y), left)
        for left in left_masks
        if min_samples_leaf <= left.sum() <= len(y) - min_samples_leaf
    ]
    return max(splits, key=lambda split: split[0], default=(0.0, None))


def fit_predict_tree(
    x: np.ndarray,
    y: np.ndarray,
    max_depth: int,
    max_leaves: int,
    min_samples_leaf: int,
    l2_penalty: float,
) -> np.ndarray:
    """Grow a regression tree leaf-wise (best-first) and return its predictions for the training rows."""
    leaves = [(0, np.arange(len(y)))]
    while len(leaves) < max_leaves:
        splits = [
            (
                find_best_split(x[rows], y[rows], min_samples_leaf, l2_penalty)
                if depth < max_depth
                else (0.0, None)
            )
            for depth, rows in leaves
        ]
        best_index = int(np.argmax([gain for gain, _ in splits]))
        gain, left = splits[best_index]
        if gain <= 1e-12:
            break
        depth, rows = leaves.pop(best_index)
        leaves += [(depth + 1, rows[left]), (depth + 1, rows[~left])]
    predictions = np.empty(len(y))
    for _, rows in leaves:
        predictions[rows] = y[rows].sum() / (len(rows) + l2_penalty)
    return predictions
