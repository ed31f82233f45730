"""Error metrics and inverse-RMSE weighted blending of predictions.

Predictions have the columns key, ``model``, ``day``, ``actual`` and ``predicted``. There is one row per location,
model and day, so windows partitioned by location stay small regardless of the number of readings or revisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationcast.functions.columns import (
    aggregate,
    array_literal,
    round_for_comparison,
    sql_literal,
    quote_identifier,
    with_sql_columns,
)
from stationcast.operators.daily import (
    repartition_by_series,
    compute_daily_means,
    held_out_count,
)
from stationcast.operators.ordering import first_per_key
from stationcast.settings import ENSEMBLE, Panel

# Avoids division by zero in the weight of a zero-error model and in MAPE at a temperature of 0.
EPSILON = 1e-6
METRIC_NAMES = ("mae", "rmse", "mape", "r2")


def get_latest_forecasts(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    """Return the latest forecast per location, model and ``day``; a null is a retraction. Supports streaming input."""
    revisions_df = forecasts_df.selectExpr(
        quote_identifier(panel.key),
        "model",
        "target_day AS day",
        "forecast_id",
        "predicted_celsius AS predicted",
    )
    return first_per_key(
        revisions_df, [panel.key, "model", "day"], "forecast_id", pick="max_by"
    )


def compute_daily_actuals(observations_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute the target's daily mean as ``actual`` for days with readings; gaps are not filled."""
    key = quote_identifier(panel.key)
    target = quote_identifier(panel.target)
    return compute_daily_means(
        observations_df.filter(f"{target} IS NOT NULL"), panel
    ).selectExpr(key, "day", f"{target} AS actual")


def join_forecasts_to_actuals(
    forecasts_df: DataFrame, observations_df: DataFrame, panel: Panel
) -> DataFrame:
    """Left-join the latest external forecasts to daily actuals; ``actual`` is null on days without observations."""
    latest_df = (
        get_latest_forecasts(forecasts_df, panel)
        .filter("predicted IS NOT NULL")
        .drop("forecast_id")
    )
    return repartition_by_series(
        latest_df.join(
            compute_daily_actuals(observations_df, panel), [panel.key, "day"], "left"
        ),
        panel,
    )


def compute_error_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``days`` with an actual and compute MAE, RMSE, MAPE and R², which are null if there are no predictions."""
    error_sql = "(actual - predicted)"
    mse_sql = f"avg({error_sql} * {error_sql})"
    # Constant actuals have no variance to explain, so R² is 1 for a perfect forecast and 0 otherwise.
    r2_sql = f"""CASE WHEN count({error_sql}) < 2 THEN NULL WHEN var_pop(actual) < 1e-12 THEN if(sqrt({mse_sql}) < 1e-6, 1D, 0D)
        ELSE 1 - {mse_sql} / var_pop(actual) END"""
    metric_exprs = {
        "days": "count(*)",
        "mae": f"avg(abs{error_sql})",
        "rmse": f"sqrt({mse_sql})",
        "mape": f"100 * avg(abs{error_sql} / (abs(actual) + {EPSILON}))",
        "r2": r2_sql,
    }
    return aggregate(
        predictions_df.filter("actual IS NOT NULL"), group_cols, metric_exprs
    )


def with_ensemble_weights(
    metrics_df: DataFrame, key: str, is_member: str = "true"
) -> DataFrame:
    """Add each member's ``weight``, normalized to sum to 1 per location; 0 without an RMSE, null for non-members."""
    raw_weight_sql = f"if({is_member}, coalesce(1 / (rmse + {EPSILON}), 0D), NULL)"
    normalized_weight_sql = f"try_divide({raw_weight_sql}, sum({raw_weight_sql}) OVER (PARTITION BY {quote_identifier(key)}))"
    return with_sql_columns(
        metrics_df, {"weight": f"coalesce({normalized_weight_sql}, {raw_weight_sql})"}
    )


def _with_inverse_rmse_weights(
    predictions_df: DataFrame, key: str, counts: str = "true"
) -> DataFrame:
    squared_error_sql = (
        f"if({counts}, (actual - predicted) * (actual - predicted), NULL)"
    )
    rmse_sql = f"sqrt(avg({squared_error_sql}) OVER (PARTITION BY {quote_identifier(key)}, model))"
    return with_sql_columns(
        predictions_df,
        {"trust": f"if(predicted IS NULL, NULL, 1 / ({rmse_sql} + {EPSILON}))"},
    )


# Clamp the weighted mean so that floating-point error can't push it outside the range of the members' predictions.
BLEND_SQL = "greatest(min(predicted), least(max(predicted), sum(trust * predicted) / sum(trust)))"


def blend_predictions(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return one blended prediction per location and day, from members that have both an RMSE and a prediction."""
    members_df = _with_inverse_rmse_weights(predictions_df, key).filter(
        "trust IS NOT NULL"
    )
    return aggregate(
        members_df,
        [key, "day"],
        {"member_count": "count(*)", "predicted": BLEND_SQL, "actual": "max(actual)"},
    )


def with_ensemble(
    predictions_df: DataFrame, key: str, name: str | None = ENSEMBLE
) -> DataFrame:
    """Add each member's daily ``weight`` and append the blended prediction as an additional model."""
    daily_df = aggregate(
        _with_inverse_rmse_weights(predictions_df, key),
        [key, "day"],
        {
            "actual": "max(actual)",
            "total": "sum(trust)",
            "members": "collect_list(struct(model, predicted, coalesce(trust, 0D) AS trust))",
            "blend": f"struct(string({sql_literal(name)}) AS model, {BLEND_SQL} AS predicted, double(NULL) AS trust)",
        },
    )
    return daily_df.selectExpr("*", "inline(concat(members, array(blend)))").selectExpr(
        quote_identifier(key),
        "day",
        "model",
        "actual",
        "predicted",
        "coalesce(trust / total, trust) AS weight",
    )


def compare_models(
    predictions_df: DataFrame, key: str, members: Sequence[str]
) -> DataFrame:
    """Compute metrics and weights for the members and ensemble; ``is_best`` flags the first with the lowest MAE."""
    metrics_df = compute_error_metrics(
        with_ensemble(predictions_df, key), [key, "model"]
    ).withColumnRenamed("days", "test_days")
    order_by = (
        f"mae NULLS LAST, array_position({array_literal([*members, ENSEMBLE])}, model)"
    )
    is_best = f"row_number() OVER (PARTITION BY {quote_identifier(key)} ORDER BY {order_by}) = 1"
    return with_sql_columns(
        with_ensemble_weights(metrics_df, key, f"model != '{ENSEMBLE}'"),
        {"is_best": is_best},
    )


def compare_best_to_blend(predictions_df: DataFrame, key: str) -> DataFrame:
    """Compare each location's most accurate member with the blend in-sample, on the days used to fit its weights."""
    metrics_df = compute_error_metrics(
        with_ensemble(predictions_df.filter("actual IS NOT NULL"), key, name=None),
        [key, "model"],
    )
    member_filter = "FILTER (WHERE model IS NOT NULL)"
    blend_filter = "FILTER (WHERE model IS NULL)"
    agg_exprs = {
        "best": f"min_by(struct(model, mae), struct({round_for_comparison('mae')}, model)) {member_filter}",
        "best_rmse": f"min(rmse) {member_filter}",
        "ensemble_mae": f"max(mae) {blend_filter}",
        "ensemble_rmse": f"max(rmse) {blend_filter}",
    }
    return aggregate(metrics_df, [key], agg_exprs).selectExpr(
        quote_identifier(key),
        "best.model AS best_model",
        "best.mae AS best_mae",
        "best_rmse",
        "ensemble_mae",
        "ensemble_rmse",
        "ensemble_mae < best.mae - 1e-9 AS ensemble_wins",
        "if(best_rmse < 1e-9, NULL, ensemble_rmse / best_rmse) AS rmse_ratio",
    )


def score_blend_on_holdout(
    predictions_df: DataFrame, key: str, test_fraction: float
) -> DataFrame:
    """Evaluate the blend on each location's latest days with actuals, using weights fitted on the earlier days."""
    partition_clause = f"PARTITION BY {quote_identifier(key)}"
    labeled_df = predictions_df.filter("actual IS NOT NULL")
    ranked_df = with_sql_columns(
        labeled_df, {"number": f"dense_rank() OVER ({partition_clause} ORDER BY day)"}
    )
    day_count_sql = f"max(number) OVER ({partition_clause})"
    split_df = with_sql_columns(
        ranked_df,
        {
            "held_out": f"number > {day_count_sql} - {held_out_count(day_count_sql, test_fraction)}"
        },
    )
    holdout_df = _with_inverse_rmse_weights(split_df, key, "NOT held_out").filter(
        "held_out AND trust IS NOT NULL"
    )
    blended_df = aggregate(
        holdout_df, [key, "day"], {"predicted": BLEND_SQL, "actual": "max(actual)"}
    )
    return compute_error_metrics(blended_df, [key]).selectExpr(
        quote_identifier(key), "days AS holdout_days", "mae", "rmse"
    )
