"""Univariate baseline models, fitted to each location's daily target in parallel."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.columns import sql_literal, quote_identifier
from stationcast.models.arima import fit_arima
from stationcast.models.seasonal import fit_seasonal_components
from stationcast.operators.tasks import map_groups
from stationcast.settings import ARIMA, ForecastSettings, Panel

# Exceptions a fit may raise on unusable data. Any other exception is a bug and must fail the job.
FIT_ERRORS = (ValueError, ArithmeticError)
MAX_ABS_VALUE = 1e37


def power_of_two_scale(values: np.ndarray) -> float:
    """Return a power of two above all absolute values.

    The thresholds are offset from round numbers so that floating-point noise doesn't change the result.
    """
    if not (max_abs := np.abs(values).max(initial=0)) < MAX_ABS_VALUE:
        raise ValueError(f"a fit needs values below {MAX_ABS_VALUE:g}")
    return 2.0 ** int(np.frexp(1.0123 * max_abs)[1])


def quantize(values: np.ndarray, step: np.ndarray | None = None) -> np.ndarray:
    """Round off the least significant bits, which depend on the summation order of a day's readings."""
    step = power_of_two_scale(values) * 2.0**-37 if step is None else step
    return np.rint(values / step) * step


class SplitSeries(NamedTuple):
    """One location's daily rows sorted by day, including warm-up days, with its train and test slices."""

    rows: pa.Table
    actual: np.ndarray
    train: slice
    test: slice

    @classmethod
    def of(cls, table: pa.Table) -> SplitSeries:
        table = table.sort_by("day")
        splits = table["split"].to_pylist()
        train_start = splits.index("train")
        test_start = splits.index("test")
        return cls(
            table,
            table["actual"].to_numpy(),
            slice(train_start, test_start),
            slice(test_start, len(splits)),
        )


def forecast_baseline(
    model: str, values: np.ndarray, steps: int, settings: ForecastSettings
) -> np.ndarray:
    """Fit the ARIMA or seasonal-trend baseline to daily values and forecast the next ``steps`` days."""
    if model == ARIMA:
        return fit_arima(quantize(values), settings.arima_order).forecast(steps)
    return sum(fit_seasonal_components(quantize(values), steps).values())[len(values) :]


def _fit_holdout_and_forecast(
    split: DataFrame,
    settings: ForecastSettings,
    fit_predict: Callable[[np.ndarray, int], dict],
    extra_cols: list[str],
    with_training_days: bool,
) -> DataFrame:
    """Fit on the training split to predict the test split, and refit on the full series to forecast the future.

    ``fit_predict`` returns columns whose last entries are the predicted days. A failed fit yields nulls and a ``reason``.
    """
    panel, horizon = settings.panel, settings.horizon

    def fit_series(table: pa.Table) -> dict:
        series = SplitSeries.of(table)
        if table["refit"][0].as_py():
            fit_slice = slice(0, series.test.stop)
            start = series.test.stop
            end = series.test.stop + horizon
        else:
            fit_slice, end = series.train, series.test.stop
            start = series.train.start if with_training_days else series.test.start
        day_offsets = np.arange(start, end)
        result = {
            "day": np.datetime64(series.rows["day"][0].as_py()) + day_offsets,
            "phase": np.array(["train", "test", "future"])[
                np.digitize(day_offsets, [series.test.start, series.test.stop])
            ],
            "step": day_offsets - fit_slice.stop + 1,
        }
        if end == series.test.stop:
            result["actual"] = series.actual[start:]
        try:
            outputs = fit_predict(
                quantize(series.actual[fit_slice]), end - fit_slice.stop
            )
        except FIT_ERRORS as error:
            return result | {"reason": [str(error)] * len(day_offsets)}
        return result | {
            name: values[-len(day_offsets) :] for name, values in outputs.items()
        }

    inputs_df = split.selectExpr(
        quote_identifier(panel.key),
        "day",
        "split",
        f"{quote_identifier(panel.target)} AS actual",
        "explode(array(false, true)) AS refit",
    )
    double_fields = ", ".join(
        f"{name} double" for name in ["actual", "predicted", *extra_cols]
    )
    schema = f"day date, phase string, step int, {double_fields}, reason string"
    return map_groups(inputs_df, [panel.key, "refit"], fit_series, schema).drop("refit")


def predict_arima(split: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return ARIMA predictions and fitted coefficients for each series' test and future days."""
    order = settings.arima_order
    coefficient_cols = [
        f"{prefix}{lag + 1}"
        for prefix, num_lags in (("ar", order[0]), ("ma", order[2]))
        for lag in range(num_lags)
    ]

    def fit_predict(values: np.ndarray, steps: int) -> dict:
        model = fit_arima(values, order)
        coefficients = {
            name: np.full(steps, value)
            for name, value in zip(coefficient_cols, [*model.ar, *model.ma])
        }
        return {"predicted": model.forecast(steps), **coefficients}

    return _fit_holdout_and_forecast(
        split, settings, fit_predict, coefficient_cols, with_training_days=False
    )


def predict_seasonal_trend(split: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return seasonal-trend predictions and their components for each series' training, test and future days."""

    def fit_predict(values: np.ndarray, steps: int) -> dict:
        components = fit_seasonal_components(values, steps)
        return {"predicted": sum(components.values()), **components}

    return _fit_holdout_and_forecast(
        split,
        settings,
        fit_predict,
        ["trend", "weekly", "yearly"],
        with_training_days=True,
    ).drop("step")


def get_failed_fits(predictions_df: DataFrame, panel: Panel, model: str) -> DataFrame:
    """Return one row per location and phase whose fit failed, with the failure reason."""
    failed_df = predictions_df.filter("reason IS NOT NULL AND phase != 'train'")
    return failed_df.selectExpr(
        quote_identifier(panel.key), f"{sql_literal(model)} AS model", "phase", "reason"
    ).distinct()
