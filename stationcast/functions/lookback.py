"""Lag and rolling window expressions. All of them exclude the current row."""

from __future__ import annotations

from dataclasses import replace

from stationcast.functions.columns import quote_identifier
from stationcast.functions.times import DAILY_CALENDAR_FIELDS, calendar_columns
from stationcast.settings import Panel


def lag_columns(panel: Panel, window_spec: str) -> dict[str, str]:
    """Return lag expressions for every variable; ``window_spec`` holds the PARTITION BY and ORDER BY clauses."""
    return {
        f"{name}_lag_{lag}": f"lag({quote_identifier(name)}, {lag}) OVER ({window_spec})"
        for name in panel.variables
        for lag in panel.lags
    }


def rolling_columns(panel: Panel, window_spec: str) -> dict[str, str]:
    """Return the rolling mean and sample stddev of the preceding rows; stddev is 0 with fewer than two values."""
    columns = {}
    for name in panel.variables:
        for window_size in panel.windows:
            windowed_arg = f"({quote_identifier(name)}) OVER ({window_spec} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
            columns[f"{name}_roll_mean_{window_size}"] = f"avg{windowed_arg}"
            columns[f"{name}_roll_std_{window_size}"] = (
                f"coalesce(stddev_samp{windowed_arg}, 0D)"
            )
    return columns


def lookback_columns(panel: Panel, window_spec: str) -> dict[str, str]:
    return lag_columns(panel, window_spec) | rolling_columns(panel, window_spec)


def daily_window_spec(panel: Panel) -> str:
    """Return the window spec for a daily series. One row per day bounds the partition size, even for hot keys."""
    return f"PARTITION BY {quote_identifier(panel.key)} ORDER BY day"


def daily_feature_columns(panel: Panel) -> dict[str, str]:
    return lookback_columns(panel, daily_window_spec(panel)) | calendar_columns(
        "day", DAILY_CALENDAR_FIELDS
    )


def feature_variables(panel: Panel) -> list[str]:
    """Return the source variable for each entry of ``feature_names``; calendar features map to themselves."""
    univariate_panels = (
        replace(panel, target=name, drivers=()) for name in panel.variables
    )
    feature_to_variable = {
        feature: p.target
        for p in univariate_panels
        for feature in lookback_columns(p, "")
    }
    return [
        feature_to_variable.get(feature, feature) for feature in feature_names(panel)
    ]


def feature_names(panel: Panel) -> list[str]:
    """Return the names of the features used to predict the daily target, in model input order."""
    return [*panel.drivers, *daily_feature_columns(panel)]
