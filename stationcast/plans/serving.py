"""Batch processing of the forecast service's request log."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import (
    array_literal,
    sql_literal,
    quote_identifier,
    with_sql_columns,
)
from stationcast.operators import daily, importance, requests
from stationcast.operators.joins import lookup_join
from stationcast.operators.model_input import explode_forecast_steps
from stationcast.operators.stored_models import StoredModels
from stationcast.plans.explanation import rank_features
from stationcast.plans.stored_forecasts import compute_location_weights
from stationcast.settings import TREE_MODELS, ForecastSettings, ServiceSettings
from stationcast.sources import store
from stationcast.sources.files import materialize, resolve_output_dir
from stationcast.sources.provenance import data_version, digest
from stationcast.sources.tables import read_table

DEFAULTS = ServiceSettings()


def _compute_forecasts(
    requests_df: DataFrame,
    max_horizon: int,
    observations: DataFrame,
    trees: DataFrame,
    settings: ForecastSettings,
) -> DataFrame:
    """Forecast each requested location once up to ``max_horizon``, then slice the result to each request's horizon."""
    panel = settings.panel.within(observations.columns)
    daily_means = daily.compute_daily_means(observations, panel).join(
        requests_df, panel.key, "semi"
    )
    series = daily.repartition_by_series(
        materialize(daily.fill_missing_days(daily_means, panel)), panel
    )
    models = StoredModels(trees, panel)
    forecasts = models.forecast(
        series,
        max_horizon,
        compute_location_weights(series, models, settings.test_share),
    )
    return requests_df.join(forecasts, panel.key).selectExpr(
        quote_identifier(panel.key),
        "horizon",
        "last_day",
        "slice(forecast, 1, horizon) AS forecast",
    )


def serve_forecasts(
    request_log: DataFrame,
    observations: DataFrame,
    trees: DataFrame,
    output_dir: str,
    settings: ServiceSettings = DEFAULTS,
) -> DataFrame:
    """Serve logged forecast requests from stored models and write rejected ones to ``refused_requests``.

    Results are cached by location and horizon for each version of the inputs. Only cache misses are computed.
    """
    panel = settings.forecast.panel
    is_valid_horizon = requests.valid_horizon_sql(settings)
    key = quote_identifier(panel.key)
    cache_keys = [panel.key, "horizon"]
    requests_df = requests.with_defaults(request_log, settings).filter(
        f"endpoint = '{requests.FORECAST}'"
    )
    requests_df = requests_df.select("request_id", key, "horizon")
    version = digest(data_version(observations), data_version(trees), settings.forecast)
    cache_table = store.VersionedTable(
        request_log.sparkSession, f"{output_dir}/answers/{version}"
    )

    cache_misses = (
        requests_df.filter(f"{key} IS NOT NULL AND {is_valid_horizon}")
        .select(key, "horizon")
        .distinct()
    )
    cache_misses = materialize(
        cache_misses.join(cache_table.read(), cache_keys, "anti")
        if cache_table.exists()
        else cache_misses
    )
    max_horizon = cache_misses.selectExpr("max(horizon)").first()[0]
    if max_horizon or not cache_table.exists():
        cache_table.add(
            _compute_forecasts(
                cache_misses,
                max_horizon or settings.min_horizon,
                observations,
                trees,
                settings.forecast,
            )
        )

    responses_df = lookup_join(requests_df, cache_table.read(), cache_keys)
    reason_expr = f"""CASE WHEN {key} IS NULL THEN 'no_location' WHEN NOT {is_valid_horizon} THEN 'horizon_out_of_range'
        ELSE 'unknown_location_or_too_few_days' END AS reason"""
    rejected_df = responses_df.filter("last_day IS NULL").selectExpr(
        "request_id", key, "horizon", reason_expr
    )
    store.save(rejected_df, output_dir, "refused_requests")
    steps_df = explode_forecast_steps(
        responses_df.filter("last_day IS NOT NULL"), panel
    )
    return steps_df.select(
        "request_id", "step", key, "day", quote_identifier(f"forecast_{panel.target}")
    )


def _compute_explanations(
    requests_df: DataFrame,
    model_names: list[str],
    observations: DataFrame,
    trees: DataFrame,
    settings: ServiceSettings,
) -> DataFrame:
    """Return the top features for each requested location and model, computed over all its test days."""
    panel = settings.forecast.panel.within(observations.columns)
    explanation_settings = replace(settings.explanation, shapley_days=None)
    series = daily.fill_missing_days(
        daily.compute_daily_means(observations, panel).join(
            requests_df, panel.key, "semi"
        ),
        panel,
    )
    test_features = materialize(
        daily.build_held_out_features(series, panel, settings.forecast.test_share)
    )

    def rank_model_features(model_name: str) -> DataFrame:
        model_features = test_features.join(
            requests_df.filter(requests_df["model"] == model_name), panel.key, "semi"
        )
        return rank_features(
            StoredModels(trees, panel, [model_name]),
            model_features,
            explanation_settings,
        )

    ranking = importance.with_exogenous_fraction(
        reduce(DataFrame.unionByName, map(rank_model_features, model_names)), panel
    )
    return importance.shown_leaders(
        ranking, panel, explanation_settings.leading_features
    )


def serve_explanations(
    request_log: DataFrame,
    observations: DataFrame,
    trees: DataFrame,
    output_dir: str,
    settings: ServiceSettings = DEFAULTS,
) -> DataFrame:
    """Serve logged explanation requests from stored models and write rejected ones to ``refused_explanations``.

    If the requested model isn't stored, the first stored one is used. Results are cached by location and model, with
    a rounded copy in ``display``, for each version of the inputs and settings. Only cache misses are computed.
    """
    spark = request_log.sparkSession
    key = settings.forecast.panel.key
    available_models = [row.model for row in trees.select("model").distinct().collect()]
    fallback_model = sql_literal(
        next((name for name in TREE_MODELS if name in available_models), None)
    )
    model_expr = f"if(array_contains(cast({array_literal(available_models)} AS array<string>), model), model, {fallback_model}) AS model"
    validated_df = requests.judge(request_log, observations, settings).filter(
        f"endpoint = '{requests.EXPLANATION}'"
    )
    requests_df = materialize(
        validated_df.selectExpr(
            "request_id", quote_identifier(key), model_expr, "refusal"
        )
    )
    cache_keys = [key, "model"]

    version = digest(data_version(observations), data_version(trees), settings)
    cache_table, display_table = (
        store.VersionedTable(spark, f"{output_dir}/explanations/{version}/{name}")
        for name in ("answers", "display")
    )
    cache_misses = (
        requests_df.filter("refusal IS NULL AND model IS NOT NULL")
        .select(*map(quote_identifier, cache_keys))
        .distinct()
    )
    cache_misses = materialize(
        cache_misses.join(cache_table.read(), cache_keys, "anti")
        if cache_table.exists()
        else cache_misses
    )
    model_names = [
        row.model for row in cache_misses.select("model").distinct().collect()
    ]
    if model_names or not cache_table.exists():
        cache_table.add(
            _compute_explanations(
                cache_misses,
                model_names or [settings.explanation.model],
                observations,
                trees,
                settings,
            )
        )
    display_table.replace(importance.rounded_for_display(cache_table.read()))

    reason_expr = """coalesce(refusal, CASE WHEN model IS NULL THEN 'no_stored_model'
        WHEN position IS NULL THEN 'too_few_days' END)"""
    responses_df = with_sql_columns(
        lookup_join(requests_df, cache_table.read(), cache_keys),
        {"reason": reason_expr},
    )
    rejected_df = responses_df.filter(
        "reason IS NOT NULL AND coalesce(position, 1) = 1"
    )
    store.save(
        rejected_df.select("request_id", *map(quote_identifier, cache_keys), "reason"),
        output_dir,
        "refused_explanations",
    )
    return responses_df.filter("reason IS NULL").select(
        "request_id", *map(quote_identifier, cache_table.read().columns)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, settings: ServiceSettings = DEFAULTS
) -> DataFrame:
    """Classify each logged request as rejected, computed or served from the cache."""
    request_log, observations = (
        read_table(spark, data_dir, name)
        for name in ("service_requests", "observations")
    )
    return requests.resolve_request_status(request_log, observations, settings)


def serve_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ServiceSettings = DEFAULTS,
) -> DataFrame:
    """Return the forecast for each valid request, with one row per day up to the requested horizon."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("service_requests", "observations", "model_trees")
    )
    return serve_forecasts(
        *tables, resolve_output_dir(spark, out_dir, "serve"), settings
    )


def serve_explanation_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ServiceSettings = DEFAULTS,
) -> DataFrame:
    """Return the top features for the model and location of each valid explanation request."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("service_requests", "observations", "model_trees")
    )
    return serve_explanations(
        *tables, resolve_output_dir(spark, out_dir, "serve"), settings
    )
