"""Rolling-origin backtesting of the recursive ensemble, using only the data available at each origin.

Daily features only use past data, with one exception: a driver's first value is backfilled. A series therefore
has the same features for all origins with the same available drivers, and is scored once for all of them.

Every table joined here grows with the input, so all joins are hinted as sort-merge. Otherwise Spark would estimate the
stored tables by their compressed size, before their rows are multiplied, and collect them on the driver for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate, quote_identifier, with_sql_columns
from stationcast.functions.lookback import daily_window_spec
from stationcast.operators import daily, scoring
from stationcast.operators.model_input import explode_forecast_steps
from stationcast.operators.stored_models import StoredModels
from stationcast.settings import Panel
from stationcast.sources.files import materialize


def _build_forecast_origins(
    daily_means: DataFrame, panel: Panel, test_share: float
) -> DataFrame:
    """Return observed days from the last training day on, with the ``known`` drivers and train/test split as of each."""
    window_spec = daily_window_spec(panel)
    warm_up = max(panel.lags)
    availability_flags = ", ".join(
        f"count({quote_identifier(name)}) OVER ({window_spec}) > 0"
        for name in panel.variables
    )
    first_day, last_day = (
        f"{agg}(day) OVER ({window_spec} {daily.UNBOUNDED_FRAME})"
        for agg in ("min", "max")
    )
    days = daily_means.selectExpr(
        quote_identifier(panel.key),
        "day AS origin",
        f"{quote_identifier(panel.target)} AS origin_value",
        f"array({availability_flags}) AS known",
        f"datediff(day, {first_day}) + 1 - {warm_up} AS usable",
        f"datediff({last_day}, {first_day}) + 1 - {warm_up} AS in_all",
    )
    training_days = f"in_all - {daily.held_out_count('in_all', test_share)}"
    days = with_sql_columns(
        days, {"tested": daily.held_out_count("usable", test_share)}
    )
    return days.filter(
        f"origin_value IS NOT NULL AND usable >= {training_days} AND usable > tested"
    )


def backtest_forecasts(
    readings: DataFrame, models: StoredModels, horizon: int, test_share: float
) -> DataFrame:
    """Return ``predicted``, ``actual`` and ``origin_value`` per location, ``origin`` and ``step``, for observed days."""
    panel = models.panel
    key = quote_identifier(models.panel.key)
    daily_means = materialize(daily.compute_daily_means(readings, panel))
    origins = materialize(_build_forecast_origins(daily_means, panel, test_share))
    masked_columns = {
        name: f"if(known[{i}], {quote_identifier(name)}, NULL)"
        for i, name in enumerate(panel.variables)
    }
    availability = origins.select(key, "known").distinct()
    masked_series = with_sql_columns(
        daily.fill_missing_days(daily_means, panel).join(
            availability.hint("merge"), panel.key
        ),
        masked_columns,
    )

    def with_composite_key(df: DataFrame, *key_fields: str) -> DataFrame:
        """Key by location and ``key_fields``, so the forecasting operators treat each combination as a separate series."""
        return with_sql_columns(
            df, {panel.key: f"struct({key}, {', '.join(key_fields)})"}
        )

    # A key containing a double makes Spark reshuffle at every step, so cast the value to a string, which is lossless.
    origin_fields = ("origin", "string(origin_value) AS origin_value")
    predictions = models.predictions(
        daily.build_feature_matrix(
            daily.repartition_by_series(
                with_composite_key(masked_series, "known"), panel
            ),
            panel,
        )
    )
    squared_errors_sql = "sort_array(collect_list(struct(day, pow(actual - predicted, 2) AS square))).square"
    errors = aggregate(
        predictions, [panel.key, "model"], {"squares": squared_errors_sql}
    ).select(f"{key}.*", "model", "squares")
    sse_sql = "aggregate(slice(squares, int(usable - tested + 1), int(tested)), 0D, (total, square) -> total + square)"
    scores = with_sql_columns(
        origins.join(errors.hint("merge"), [panel.key, "known"]),
        {"rmse": f"sqrt({sse_sql} / tested)"},
    )
    weights = scoring.with_ensemble_weights(
        with_composite_key(scores, *origin_fields).select(key, "model", "rmse"),
        panel.key,
    )

    lookback_days = with_sql_columns(
        origins,
        {"day": f"explode(sequence(date_sub(origin, {panel.lookback - 1}), origin))"},
    )
    history = with_composite_key(
        masked_series.join(lookback_days.hint("merge"), [panel.key, "known", "day"]),
        *origin_fields,
    )
    forecasts = explode_forecast_steps(
        models.forecast(daily.repartition_by_series(history, panel), horizon, weights),
        panel,
    )
    forecasts = forecasts.selectExpr(
        f"{key}.*",
        "step",
        "day",
        f"{quote_identifier(f'forecast_{panel.target}')} AS predicted",
    )
    actuals = daily_means.selectExpr(
        key, "day", f"{quote_identifier(panel.target)} AS actual"
    ).filter("actual IS NOT NULL")
    return with_sql_columns(forecasts, {"origin_value": "double(origin_value)"}).join(
        actuals.hint("merge"), [panel.key, "day"]
    )


def score_by_step(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Compute error metrics for ``backtest_forecasts`` per location and step, including a persistence baseline."""
    metrics = {
        "origin_count": "count(*)",
        "bias": "avg(actual - predicted)",
        "mae": "avg(abs(actual - predicted))",
        "rmse": "sqrt(avg(pow(actual - predicted, 2)))",
        "persistence_rmse": "sqrt(avg(pow(actual - origin_value, 2)))",
    }
    return aggregate(forecasts, [panel.key, "step"], metrics)
