"""Jobs that train, evaluate and forecast with per-location models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import non_finite_as_null, quote_identifier
from stationcast.operators import daily, scoring, series_models
from stationcast.operators.fitting import fit_members
from stationcast.operators.members import EnsembleMembers
from stationcast.operators.pooled import PooledModel
from stationcast.operators.uncertainty import with_band
from stationcast.settings import (
    ARIMA,
    DEFAULT_TREE_MODEL,
    ENSEMBLE,
    SEASONAL_TREND,
    ForecastSettings,
)
from stationcast.sources import store
from stationcast.sources.files import materialize, resolve_output_dir
from stationcast.sources.tables import read_table

DEFAULTS = ForecastSettings()


class Evaluation(NamedTuple):
    members: EnsembleMembers
    predictions: DataFrame
    scores: DataFrame


class ForecastRun(NamedTuple):
    series: DataFrame
    scores: DataFrame
    forecast: DataFrame


def evaluate(
    series: DataFrame,
    folder: str,
    settings: ForecastSettings = DEFAULTS,
    to_forecast: bool = True,
) -> Evaluation:
    """Fit the ensemble members on daily series and write ``models``, ``test_predictions``, ``scores`` and ``failures``.

    The ensemble is weighted and scored on the same test set, so its scores are slightly optimistic.
    """
    panel = settings.panel.within(series.columns)
    members = EnsembleMembers(
        store.save(
            fit_members(series, settings, to_forecast),
            folder,
            "models",
            store.LARGE_ROW_WRITE_OPTIONS,
        ),
        panel,
    )
    predictions, scores, _ = store.save_all(
        folder,
        test_predictions=scoring.with_ensemble(members.predictions(), panel.key),
        scores=scoring.compare_models(
            members.predictions(), panel.key, settings.members
        ),
        failures=members.failures(),
    )
    return Evaluation(members, predictions, scores)


def run_forecast(
    readings: DataFrame, folder: str, settings: ForecastSettings = DEFAULTS
) -> ForecastRun:
    """Run the full forecasting pipeline for every location in ``readings``, whose timestamps must already be parsed."""
    return forecast_series(
        daily.resample_daily(non_finite_as_null(readings), settings.panel),
        folder,
        settings,
    )


def forecast_series(
    series: DataFrame, folder: str, settings: ForecastSettings = DEFAULTS
) -> ForecastRun:
    """Run ``evaluate`` on daily series, then forecast with the fitted ensemble members.

    Also writes ``daily_series``, ``forecast`` and ``left_out`` (locations excluded because their series is too short).
    """
    panel = settings.panel
    series = store.save(series, folder, "daily_series")
    members, _, scores = evaluate(
        daily.repartition_by_series(series, panel), folder, settings
    )
    columns = map(
        quote_identifier,
        [panel.key, "day", "model", "step", "weight", f"forecast_{panel.target}"],
    )
    forecast, _ = store.save_all(
        folder,
        forecast=members.forecast(series, scores, settings.horizon).select(*columns),
        left_out=daily.left_out(series, panel, settings.test_share),
    )
    return ForecastRun(series, scores, forecast)


def _load_daily_series(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> DataFrame:
    return daily.resample_daily(
        read_table(spark, data_dir, "observations"), settings.panel
    )


def _run_baseline(
    model: str,
    predict: Callable,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: ForecastSettings,
) -> DataFrame:
    folder = resolve_output_dir(spark, out_dir, model)
    split_df = daily.with_train_test_split(
        _load_daily_series(spark, data_dir, settings),
        settings.panel,
        settings.test_share,
    )
    predictions = store.save(predict(split_df, settings), folder, "predictions")
    store.save(
        series_models.get_failed_fits(predictions, settings.panel, model),
        folder,
        "failures",
    )
    return predictions.drop("reason")


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Run an ARIMA baseline per location: predict the test set, then refit and forecast. Failed fits are recorded."""
    return _run_baseline(
        ARIMA, series_models.predict_arima, spark, data_dir, out_dir, settings
    )


def seasonal_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Run a seasonal-trend baseline per location, decomposed into its components. Failed fits are recorded."""
    return _run_baseline(
        SEASONAL_TREND,
        series_models.predict_seasonal_trend,
        spark,
        data_dir,
        out_dir,
        settings,
    )


def _holdout(
    model: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: ForecastSettings,
) -> DataFrame:
    """Return one ensemble member's test set predictions and save its fitted ``models`` for reuse."""
    series = _load_daily_series(spark, data_dir, settings)
    models_df = fit_members(series, replace(settings, members=(model,)))
    models_df = store.save(
        models_df,
        resolve_output_dir(spark, out_dir, model),
        "models",
        store.LARGE_ROW_WRITE_OPTIONS,
    )
    return (
        EnsembleMembers(models_df, settings.panel.within(series.columns))
        .predictions()
        .drop("model")
    )


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Predict the test set with a random forest per location."""
    return _holdout("random_forest", spark, data_dir, out_dir, settings)


def extra_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Predict the test set with extremely randomised trees per location."""
    return _holdout("extra_trees", spark, data_dir, out_dir, settings)


def depthwise_boosting_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Predict the test set with depth-limited gradient-boosted trees per location."""
    return _holdout("depthwise_boosting", spark, data_dir, out_dir, settings)


def leafwise_boosting_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Predict the test set with leaf-wise (best-first) gradient-boosted trees per location."""
    return _holdout("leafwise_boosting", spark, data_dir, out_dir, settings)


def pooled_model_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Fit and save one model for all locations, then predict the test set. Pooling lets short series benefit from long ones."""
    panel = settings.panel
    split_df = daily.with_train_test_split(
        _load_daily_series(spark, data_dir, settings), panel, settings.test_share
    )
    features_df = materialize(
        daily.with_features(split_df, panel).filter("split IS NOT NULL")
    )
    if features_df.isEmpty():
        return features_df.selectExpr(
            quote_identifier(panel.key),
            "day",
            f"{quote_identifier(panel.target)} AS actual",
            "double(NULL) AS predicted",
        )
    model = PooledModel(
        resolve_output_dir(spark, out_dir, "pooled"), panel.within(features_df.columns)
    )
    model.fit(features_df.filter("split = 'train'"), settings.pooled, settings.seed)
    return model.predictions(features_df.filter("split = 'test'"))


def actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return the member and ensemble predictions for each test day alongside the actual values."""
    folder = resolve_output_dir(spark, out_dir, "evaluate")
    return evaluate(
        _load_daily_series(spark, data_dir, settings),
        folder,
        settings,
        to_forecast=False,
    ).predictions


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return the member and ensemble test scores per location, with the weights and a flag for the best model."""
    folder = resolve_output_dir(spark, out_dir, "evaluate")
    return evaluate(
        _load_daily_series(spark, data_dir, settings),
        folder,
        settings,
        to_forecast=False,
    ).scores


def forecast_all_locations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return the member and ensemble forecasts for each location with enough history."""
    observations = read_table(spark, data_dir, "observations")
    return run_forecast(
        observations, resolve_output_dir(spark, out_dir, "forecast"), settings
    ).forecast


def single_model_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = DEFAULT_TREE_MODEL,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Forecast each location with a single member, feeding back its own predictions instead of the ensemble's."""
    forecast = forecast_all_locations(
        spark, data_dir, out_dir, replace(settings, members=(model,))
    )
    return forecast.filter(forecast["model"] == model).drop("weight")


def forecast_world(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return the member and ensemble forecasts of the global daily mean, with each model's test RMSE."""
    world_series = daily.resample_world_daily(
        read_table(spark, data_dir, "observations"), settings.panel
    )
    run = forecast_series(
        world_series, resolve_output_dir(spark, out_dir, "forecast"), settings
    )
    forecast = run.forecast.drop(settings.panel.key)
    return forecast.join(run.scores.select("model", "rmse"), "model").select(
        *map(quote_identifier, forecast.columns), "rmse"
    )


def forecast_uncertainty_band(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = DEFAULTS,
) -> DataFrame:
    """Return each location's ensemble forecast with a one-standard-deviation band that widens with each step."""
    run = run_forecast(
        read_table(spark, data_dir, "observations"),
        resolve_output_dir(spark, out_dir, "forecast"),
        settings,
    )
    forecast, scores = (
        df.filter(f"model = '{ENSEMBLE}'") for df in (run.forecast, run.scores)
    )
    return with_band(
        forecast.drop("model", "weight"),
        scores,
        run.series,
        settings.panel,
        settings.horizon,
    )
