"""Batch inference and forecasting with the pretrained tree models in ``model_trees``. No models are trained."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import quote_identifier
from stationcast.operators import backtest, daily, scoring
from stationcast.operators.model_input import explode_forecast_steps
from stationcast.operators.stored_models import StoredModels
from stationcast.settings import ForecastSettings, Panel
from stationcast.sources import store
from stationcast.sources.exports import export_timelines
from stationcast.sources.files import materialize, resolve_output_dir
from stationcast.sources.tables import read_table

logger = logging.getLogger(__name__)

DEFAULTS = ForecastSettings()


def load_series_and_models(
    spark: SparkSession, data_dir: str, panel: Panel, model_name: str | None = None
) -> tuple[DataFrame, StoredModels]:
    """Load the daily series and all stored models, or only ``model_name``. Log a warning if the name is unknown."""
    series = daily.resample_daily(read_table(spark, data_dir, "observations"), panel)
    trees = read_table(spark, data_dir, "model_trees")
    models = StoredModels(
        trees,
        panel.within(series.columns),
        None if model_name is None else [model_name],
    )
    if model_name is not None and not models.names:
        logger.warning(
            "There is no stored model named %r, so the result is empty", model_name
        )
    return series, models


def compute_location_weights(
    series: DataFrame, models: StoredModels, test_share: float
) -> DataFrame:
    """Compute each model's test RMSE and ensemble ``weight`` per location."""
    key = models.panel.key
    predictions = models.predictions(
        daily.build_held_out_features(series, models.panel, test_share)
    )
    weights = scoring.with_ensemble_weights(
        scoring.compute_error_metrics(predictions, [key, "model"]), key
    )
    return weights.select(quote_identifier(key), "model", "rmse", "weight")


def run_ensemble_forecast(
    series: DataFrame, models: StoredModels, output_dir: str, settings: ForecastSettings
) -> DataFrame:
    """Save the per-location ``weights`` and the ensemble ``forecast``, and return the forecast."""
    series = daily.repartition_by_series(series, models.panel)
    weights = store.save(
        compute_location_weights(series, models, settings.test_share),
        output_dir,
        "weights",
    )
    forecast = explode_forecast_steps(
        models.forecast(series, settings.horizon, weights), models.panel
    )
    return store.save(forecast, output_dir, "forecast")


def build_timelines(
    series: DataFrame, forecast: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Union each forecast location's recent history and forecast into rows of ``date``, ``type`` and target."""
    panel = settings.panel
    key = quote_identifier(panel.key)
    target = quote_identifier(panel.target)
    history_df = daily.get_latest_days(series, panel, settings.history_days).join(
        forecast.filter("step = 1"), panel.key, "semi"
    )
    future_df = forecast.withColumnRenamed(f"forecast_{panel.target}", panel.target)
    return history_df.selectExpr(
        key, "string(day) AS date", "'historical' AS type", target
    ).unionByName(
        future_df.selectExpr(key, "string(day) AS date", "'forecast' AS type", target)
    )


def score_stored_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Predict each location's daily temperatures with every stored model and save the predictions."""
    series, models = load_series_and_models(spark, data_dir, settings.panel)
    predictions = models.predictions(daily.build_feature_matrix(series, models.panel))
    return store.save(
        predictions, resolve_output_dir(spark, out_dir, "score"), "predictions"
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast every location with one stored model, feeding each prediction into the next day's features."""
    series, models = load_series_and_models(
        spark, data_dir, settings.panel, settings.stored_model
    )
    return explode_forecast_steps(
        models.forecast(series, settings.horizon), models.panel
    )


def recursive_ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Forecast recursively with an ensemble of all stored models, weighted by inverse RMSE per location."""
    series, models = load_series_and_models(spark, data_dir, settings.panel)
    return run_ensemble_forecast(
        materialize(series),
        models,
        resolve_output_dir(spark, out_dir, "forecast"),
        settings,
    )


def recursive_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return the stored ensemble's error per step from a rolling-origin backtest on recent days, without look-ahead."""
    observations = read_table(spark, data_dir, "observations")
    models = StoredModels(
        read_table(spark, data_dir, "model_trees"),
        settings.panel.within(observations.columns),
    )
    forecasts = backtest.backtest_forecasts(
        observations, models, settings.horizon, settings.test_share
    )
    return backtest.score_by_step(forecasts, models.panel)


def _build_ensemble_timelines(
    spark: SparkSession, data_dir: str, output_dir: str, settings: ForecastSettings
) -> DataFrame:
    series, models = load_series_and_models(spark, data_dir, settings.panel)
    series = materialize(series)
    return build_timelines(
        series, run_ensemble_forecast(series, models, output_dir, settings), settings
    )


def forecast_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return recent history and the ensemble forecast, and export them as one CSV file per location."""
    output_dir = resolve_output_dir(spark, out_dir, "export")
    timelines = store.save(
        _build_ensemble_timelines(spark, data_dir, output_dir, settings),
        output_dir,
        "timelines",
    )
    export_timelines(timelines, settings.panel, output_dir)
    return timelines


def forecast_chart_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return each location's history and ensemble forecast as two chart series that overlap on the first forecast day."""
    timelines = _build_ensemble_timelines(
        spark, data_dir, resolve_output_dir(spark, out_dir, "forecast"), settings
    )
    key = quote_identifier(settings.panel.key)
    target = quote_identifier(settings.panel.target)
    historical_expr = f"if(type = 'historical', {target}, NULL)"
    return timelines.selectExpr(
        key,
        "date",
        f"coalesce({historical_expr}, lag({historical_expr}) OVER (PARTITION BY {key} ORDER BY date)) AS historical",
        f"if(type = 'forecast', {target}, NULL) AS forecast",
    )
