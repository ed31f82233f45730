"""The sequential loop of a recursive forecast, vectorised over a batch of series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from stationcast.settings import Panel


def forecast_recursively(
    features: np.ndarray,
    history: np.ndarray,
    panel: Panel,
    feature_names: Sequence[str],
    predict: Callable[[np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Forecast one step at a time, feeding each prediction back into the features of later steps.

    ``features`` (series, step, feature) holds everything except the target's lag and rolling features.
    ``history`` (series, day) holds the latest target values, padded with NaN before a series starts.
    """
    history_days = history.shape[1]
    horizon = features.shape[1]
    target = np.c_[history, np.empty((len(history), horizon))]
    for step in range(horizon):
        step_features = features[:, step].copy()
        day_index = history_days + step
        for lag in panel.lags:
            step_features[:, feature_names.index(f"{panel.target}_lag_{lag}")] = target[
                :, day_index - lag
            ]
        for window_size in panel.windows:
            window = target[:, day_index - window_size : day_index]
            count = np.count_nonzero(~np.isnan(window), axis=1)
            mean = np.nansum(window, axis=1) / count
            sum_of_squares = np.nansum((window - mean[:, None]) ** 2, axis=1)
            step_features[
                :, feature_names.index(f"{panel.target}_roll_mean_{window_size}")
            ] = mean
            step_features[
                :, feature_names.index(f"{panel.target}_roll_std_{window_size}")
            ] = np.sqrt(sum_of_squares / np.maximum(count - 1, 1))
        target[:, day_index] = predict(step_features, step)
    return target[:, history_days:]
