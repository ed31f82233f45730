"""The forecast service's validation and caching rules, applied in batch to its request log.

Requests are skewed toward a few locations, so the earliest matching request is found with an
aggregate and a lookup join rather than a window partitioned by location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationcast.functions.columns import (
    aggregate,
    sql_literal,
    quote_identifier,
    with_sql_columns,
)
from stationcast.operators.joins import lookup_join
from stationcast.settings import ServiceSettings
from stationcast.sources.files import materialize

FORECAST = "forecast"
EXPLANATION = "explainability"


def with_defaults(requests_df: DataFrame, settings: ServiceSettings) -> DataFrame:
    defaults = {
        "horizon": f"coalesce(horizon, {settings.forecast.horizon})",
        "model": f"coalesce(model, {sql_literal(settings.explanation.model)})",
    }
    return with_sql_columns(requests_df, defaults)


def valid_horizon_sql(settings: ServiceSettings) -> str:
    return f"horizon BETWEEN {settings.min_horizon} AND {settings.max_horizon}"


def judge(
    requests_df: DataFrame, observations_df: DataFrame, settings: ServiceSettings
) -> DataFrame:
    """Validate requests, adding defaults, a ``turn`` sort key and a ``refusal`` reason (null if accepted).

    An explanation request requires an earlier forecast request for its location with the default horizon.
    """
    key = settings.forecast.panel.key
    normalized_df = with_sql_columns(
        with_defaults(requests_df, settings),
        {"turn": "struct(requested_at, request_id)"},
    )
    is_default_forecast = (
        f"endpoint = '{FORECAST}' AND horizon = {settings.forecast.horizon}"
    )
    locations_df = aggregate(
        normalized_df,
        [key],
        {
            "first_forecast": f"min(turn) FILTER (WHERE {is_default_forecast})",
            "known": "true",
        },
    )
    locations_df = materialize(
        locations_df.join(
            observations_df.select(quote_identifier(key)).distinct(), key, "semi"
        )
    )
    rejection_reason_sql = f"""CASE
        WHEN endpoint NOT IN ('{FORECAST}', '{EXPLANATION}') OR {quote_identifier(key)} IS NULL
            OR endpoint = '{FORECAST}' AND NOT {valid_horizon_sql(settings)} THEN 'invalid'
        WHEN known IS NULL THEN 'unknown_location'
        WHEN endpoint = '{EXPLANATION}' AND (first_forecast IS NULL OR first_forecast > turn) THEN 'no_forecast' END"""
    return with_sql_columns(
        lookup_join(normalized_df, locations_df, [key]),
        {"refusal": rejection_reason_sql},
    )


def resolve_request_status(
    requests_df: DataFrame, observations_df: DataFrame, settings: ServiceSettings
) -> DataFrame:
    """Return each request's ``status`` and ``served_by``, the id of the request that computed its result."""
    variant_expr = {"variant": f"if(endpoint = '{FORECAST}', string(horizon), model)"}
    normalized_df = with_sql_columns(with_defaults(requests_df, settings), variant_expr)
    validated_df = with_sql_columns(
        judge(requests_df, observations_df, settings), variant_expr
    )
    cache_key = ["endpoint", settings.forecast.panel.key, "variant"]
    first_requests_df = materialize(
        aggregate(
            validated_df.filter("refusal IS NULL"),
            cache_key,
            {"first_id": "min_by(request_id, turn)"},
        )
    )
    return lookup_join(
        validated_df, first_requests_df, cache_key, keys_from=normalized_df
    ).selectExpr(
        "request_id",
        "coalesce(refusal, if(request_id = first_id, 'computed', 'cached')) AS status",
        "if(refusal IS NULL, first_id, NULL) AS served_by",
    )
