"""Evaluation and ensembling of external and naive baseline forecasts against observations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import quote_identifier
from stationcast.operators import daily, scoring
from stationcast.settings import ForecastSettings, Panel
from stationcast.sources import store
from stationcast.sources.files import resolve_output_dir
from stationcast.sources.tables import read_table

WEATHER_PANEL = Panel()
DEFAULTS = ForecastSettings()


def _load_external_predictions(
    spark: SparkSession, data_dir: str, panel: Panel
) -> DataFrame:
    forecasts, observations = (
        read_table(spark, data_dir, name)
        for name in ("outside_forecasts", "observations")
    )
    return scoring.join_forecasts_to_actuals(forecasts, observations, panel)


def forecast_metrics(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared for each external model and location."""
    metrics = scoring.compute_error_metrics(
        _load_external_predictions(spark, data_dir, panel), [panel.key, "model"]
    )
    return metrics.withColumnRenamed("days", "scored_days")


def ensemble_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    panel: Panel = WEATHER_PANEL,
) -> DataFrame:
    """Compute inverse-RMSE weights for each location's external models and save them for later blending."""
    weights = scoring.with_ensemble_weights(
        forecast_metrics(spark, data_dir, panel), panel.key
    )
    weights = weights.select(quote_identifier(panel.key), "model", "rmse", "weight")
    return store.save(weights, resolve_output_dir(spark, out_dir, "blend"), "weights")


def ensemble_predictions(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Return the external models' ensemble prediction per location and day, including days without observations."""
    ensemble_df = scoring.blend_predictions(
        _load_external_predictions(spark, data_dir, panel), panel.key
    )
    return ensemble_df.withColumnRenamed("day", "target_day")


def best_model_per_location(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Find each location's most accurate external model and compare it with the ensemble."""
    return scoring.compare_best_to_blend(
        _load_external_predictions(spark, data_dir, panel), panel.key
    )


def ensemble_holdout_scores(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Evaluate the ensemble on holdout days after those used to fit its weights, to avoid data leakage."""
    predictions = _load_external_predictions(spark, data_dir, settings.panel)
    return scoring.score_blend_on_holdout(
        predictions, settings.panel.key, settings.test_share
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Compute test metrics for the target's lags, rolling means and their ensemble, as baselines for trained models."""
    panel = replace(settings.panel, drivers=())
    series = daily.resample_daily(read_table(spark, data_dir, "observations"), panel)
    model_names = [
        *(f"lag_{lag}" for lag in panel.lags),
        *(f"roll_mean_{window_size}" for window_size in panel.windows),
    ]
    map_entries = ", ".join(
        f"'{model}', {quote_identifier(panel.target + '_' + model)}"
        for model in model_names
    )
    predictions = daily.build_held_out_features(
        series, panel, settings.test_share
    ).selectExpr(
        quote_identifier(panel.key),
        "day",
        f"{quote_identifier(panel.target)} AS actual",
        f"explode(map({map_entries})) AS (model, predicted)",
    )
    return scoring.compare_models(predictions, panel.key, model_names).drop("is_best")
