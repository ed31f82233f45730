"""Conversion of daily rows to model inputs, shared by persisted and per-location models."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.columns import (
    aggregate,
    double_array,
    get_existing_columns,
    quote_identifier,
    with_sql_columns,
)
from stationcast.functions.lookback import feature_names
from stationcast.functions.times import DAILY_CALENDAR_FIELDS, calendar_columns
from stationcast.models.attribution import run_permutation_trials
from stationcast.models.forest import Forest
from stationcast.operators.daily import build_future_features
from stationcast.operators.tasks import to_matrix
from stationcast.settings import ExplanationSettings, Panel

PERMUTATION_IMPORTANCE_SCHEMA = "feature string, baseline_rmse double, importance_mean double, importance_std double"


def with_feature_array(features_df: DataFrame, panel: Panel) -> DataFrame:
    """Project a feature matrix to key, ``day``, ``actual`` and a ``features`` array, keeping ``split`` if present."""
    return features_df.selectExpr(
        quote_identifier(panel.key),
        "day",
        *get_existing_columns(features_df, ["split"]),
        f"{quote_identifier(panel.target)} AS actual",
        f"{double_array(feature_names(panel))} AS features",
    )


def build_forecast_inputs(
    daily_df: DataFrame, panel: Panel, horizon: int, weights_df: DataFrame | None = None
) -> DataFrame:
    """Build one row of recursive forecast inputs per series: ``last_day``, ``recent`` and ``future`` features.

    ``weights_df`` supplies extra columns, one row per series. Once the lookback contains only forward-filled drivers,
    only the calendar features change, so later steps are appended last and skip all windows, sorts and joins.
    """
    feature_cols = feature_names(panel)
    dynamic_steps = min(horizon, panel.lookback + 1)
    steps_sql = f"sort_array(collect_list(struct(step, {double_array(feature_cols)} AS features)))"
    agg_exprs = {
        "last_day": "date_sub(min(day), 1)",
        "recent": "min_by(recent, step)",
        "future": f"{steps_sql}.features",
    }
    inputs_df = aggregate(
        build_future_features(daily_df, panel, dynamic_steps), [panel.key], agg_exprs
    )
    if weights_df is not None:
        inputs_df = inputs_df.join(weights_df.hint("merge"), panel.key)
    if dynamic_steps == horizon:
        return inputs_df
    calendar_exprs = [
        f"double({field})"
        for field in calendar_columns("day", DAILY_CALENDAR_FIELDS).values()
    ]
    remaining_days_sql = f"transform(sequence({dynamic_steps + 1}, {horizon}), step -> date_add(last_day, step))"
    constant_features_sql = f"slice(future[{dynamic_steps - 1}], 1, {len(feature_cols) - len(calendar_exprs)})"
    remaining_steps_sql = f"transform({remaining_days_sql}, day -> concat({constant_features_sql}, array({', '.join(calendar_exprs)})))"
    return with_sql_columns(
        inputs_df, {"future": f"concat(future, {remaining_steps_sql})"}
    )


def explode_forecast_steps(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    """Explode the ``forecast`` array into one row per ``step``, with ``day`` offset from ``last_day``."""
    passthrough_cols = [
        quote_identifier(name)
        for name in forecasts_df.columns
        if name not in ("last_day", "forecast")
    ]
    return forecasts_df.selectExpr(
        "*", "posexplode_outer(forecast) AS (_before, _value)"
    ).selectExpr(
        *passthrough_cols,
        "_before + 1 AS step",
        "date_add(last_day, _before + 1) AS day",
        f"_value AS {quote_identifier(f'forecast_{panel.target}')}",
    )


def compute_permutation_importance(
    forest: Forest,
    series: pa.Table,
    key: str,
    feature_cols: Sequence[str],
    settings: ExplanationSettings,
) -> dict:
    """Return one location's ``PERMUTATION_IMPORTANCE_SCHEMA`` columns. Its key seeds the RNG for reproducibility."""
    series = series.sort_by("day")
    rng = np.random.default_rng(
        [settings.seed, zlib.crc32(str(series[key][0].as_py()).encode())]
    )
    x = to_matrix(series["features"])
    y = series["actual"].to_numpy()
    baseline_rmse, importances = run_permutation_trials(
        forest, x, y, settings.shuffles, rng, settings.shuffle_score
    )
    return {
        "feature": list(feature_cols),
        "baseline_rmse": np.full(len(feature_cols), baseline_rmse),
        "importance_mean": importances.mean(axis=1),
        "importance_std": importances.std(axis=1),
    }
