"""DuckDB SQL equivalents of the ``verification`` plans."""

from stationcast.plans.features_sql import SPLIT_MATRIX
from stationcast.plans.quality_sql import for_each_column

ERROR_AGGREGATES = (
    "avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ** 2)) AS rmse"
)
_METRIC_AGGREGATES = f"""{ERROR_AGGREGATES}, 100 * avg(abs(actual - predicted) / (abs(actual) + 1e-6)) AS mape,
    CASE WHEN count(*) = 1 THEN NULL WHEN var_pop(actual) < 1e-12 THEN (rmse < 1e-6)::DOUBLE
        ELSE 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS r2"""
_INVERSE_RMSE_WEIGHT = "1 / (rmse + 1e-6) / sum(1 / (rmse + 1e-6)) OVER (PARTITION BY location_name) AS weight"
_ENSEMBLE_AGGREGATES = (
    "sum(weight * predicted) / sum(weight) AS predicted, any_value(actual) AS actual"
)

_LATEST_FORECASTS = """
    SELECT location_name, model, target_day, predicted_celsius AS predicted, actual
    FROM (
        FROM outside_forecasts
        QUALIFY row_number() OVER (PARTITION BY location_name, model, target_day ORDER BY forecast_id DESC) = 1)
    LEFT JOIN (
        SELECT location_name, last_updated::DATE AS target_day, avg(temperature_celsius) AS actual
        FROM observations GROUP BY ALL) USING (location_name, target_day)
    WHERE predicted_celsius IS NOT NULL"""
SCORED_FORECASTS = f"FROM ({_LATEST_FORECASTS}) WHERE actual IS NOT NULL"

METRICS = f"SELECT location_name, model, count(*) AS scored_days, {_METRIC_AGGREGATES} {SCORED_FORECASTS} GROUP BY 1, 2"
WEIGHTS = f"SELECT location_name, model, rmse, {_INVERSE_RMSE_WEIGHT} FROM ({METRICS})"

ENSEMBLE_FORECASTS = f"""
    SELECT location_name, target_day, count(*) AS member_count, {_ENSEMBLE_AGGREGATES}
    FROM ({_LATEST_FORECASTS}) JOIN ({WEIGHTS}) USING (location_name, model) GROUP BY 1, 2"""

BEST_MODELS = f"""
    SELECT location_name, best_model, best_mae, best_rmse, mae AS ensemble_mae, rmse AS ensemble_rmse,
        mae < best_mae - 1e-9 AS ensemble_wins, if(best_rmse < 1e-9, NULL, rmse / best_rmse) AS rmse_ratio
    FROM (
        SELECT location_name, model AS best_model, mae AS best_mae, min(rmse) OVER place AS best_rmse FROM ({METRICS})
        WINDOW place AS (PARTITION BY location_name)
        QUALIFY row_number() OVER (place ORDER BY round(mae, 9), model) = 1)
    JOIN (SELECT location_name, {ERROR_AGGREGATES} FROM ({ENSEMBLE_FORECASTS}) GROUP BY 1) USING (location_name)"""

HOLDOUT_SCORES = f"""
    WITH days AS (
        SELECT *, dense_rank() OVER (place ORDER BY target_day DESC)
            <= (count(DISTINCT target_day) OVER place + 4) // 5 AS late
        {SCORED_FORECASTS} WINDOW place AS (PARTITION BY location_name)),
    weights AS (
        SELECT location_name, model, {_INVERSE_RMSE_WEIGHT}
        FROM (SELECT location_name, model, {ERROR_AGGREGATES} FROM days WHERE NOT late GROUP BY 1, 2))
    SELECT location_name, count(*) AS holdout_days, {ERROR_AGGREGATES}
    FROM (SELECT location_name, target_day, {_ENSEMBLE_AGGREGATES}
        FROM days JOIN weights USING (location_name, model) WHERE late GROUP BY 1, 2)
    GROUP BY 1"""

_BASELINE_TEMPLATE = """
    SELECT location_name, day, '$' AS model, temperature_celsius AS actual, temperature_celsius_$ AS predicted
    FROM days"""
BASELINE_SCORES = f"""
    WITH days AS (FROM ({SPLIT_MATRIX}) WHERE split = 'test'),
    naive AS ({for_each_column(_BASELINE_TEMPLATE, ("lag_1", "lag_7", "roll_mean_3", "roll_mean_7"), " UNION ALL ")}),
    members AS (
        SELECT *, {_INVERSE_RMSE_WEIGHT}
        FROM (SELECT location_name, model, count(*) AS test_days, {_METRIC_AGGREGATES} FROM naive GROUP BY 1, 2))
    FROM members UNION ALL
    SELECT location_name, 'ensemble', count(*), {_METRIC_AGGREGATES}, NULL
    FROM (SELECT location_name, day, {_ENSEMBLE_AGGREGATES} FROM naive JOIN members USING (location_name, model) GROUP BY 1, 2)
    GROUP BY 1"""
