"""DuckDB SQL equivalents of the ``preparation`` plans, excluding the isolation forest outputs."""

from stationcast.plans import features_sql
from stationcast.plans.anomalies_sql import with_outlier_flags
from stationcast.plans.quality_sql import (
    CLEAN_READINGS,
    IMPUTED_READINGS,
    for_each_column,
)
from stationcast.schemas import (
    CATEGORICAL_COLUMNS,
    MAIN_VARIABLES,
    COORDINATES,
    SENSORS,
)


def _category_code_columns(fit_table: str) -> str:
    code_template = f"""coalesce((
        SELECT code FROM (
            SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
            FROM (SELECT DISTINCT coalesce($, 'nan') AS value FROM {fit_table}))
        WHERE value = coalesce(own.$, 'nan')), -1)::INT AS $_encoded"""
    return for_each_column(code_template, CATEGORICAL_COLUMNS)


def _z_score_columns(fit_table: str) -> str:
    mean, stddev = (
        f"(SELECT {agg_expr} FROM {fit_table})"
        for agg_expr in ("avg($)", "if(min($) = max($), 1, stddev_pop($))")
    )
    return for_each_column(
        f"(own.$ - {mean}) / {stddev} AS $_scaled", COORDINATES + SENSORS
    )


_CLEANED_CTE = f"WITH cleaned AS MATERIALIZED ({CLEAN_READINGS})"
_LAGGED_READINGS = f"""
    SELECT *, {features_sql.lags(MAIN_VARIABLES)}, {features_sql.rolling(MAIN_VARIABLES)}
    FROM ({with_outlier_flags("cleaned")}) {features_sql.reading_window("row_no")}"""
_READINGS_WITH_FULL_LAGS = f"(FROM ({_LAGGED_READINGS}) WHERE {for_each_column('$_lag_7 IS NOT NULL', MAIN_VARIABLES, ' AND ')})"

CATEGORY_CODES = (
    f"SELECT row_no, {_category_code_columns('readings')} FROM readings own"
)
Z_SCORES = f"SELECT row_no, {_z_score_columns('readings')} FROM readings own"

TRANSFORMED_NEW_READINGS = f"""
    {_CLEANED_CTE}
    SELECT row_no, {_category_code_columns("cleaned")}, {_z_score_columns("cleaned")} FROM (SELECT DISTINCT * FROM new_readings) own"""

PROCESSED_READINGS = f"""
    {_CLEANED_CTE}
    SELECT *, {features_sql.READING_CALENDAR_COLUMNS}, {_category_code_columns("cleaned")}, {_z_score_columns("cleaned")} FROM {_READINGS_WITH_FULL_LAGS} own"""

STARTUP_SUMMARIES = f"""
    {_CLEANED_CTE}
    SELECT unnest([1, 2]) AS start_no, location_name, unnest(['prepared', 'loaded']) AS origin, count(*) AS row_count,
        min(last_updated) AS first_updated, max(last_updated) AS last_updated,
        avg(temperature_celsius) AS mean_temperature, count(*) FILTER (is_outlier_iqr) AS iqr_outliers
    FROM {_READINGS_WITH_FULL_LAGS} GROUP BY location_name"""

OVERVIEW = f"""
    {_CLEANED_CTE}, kept AS {_READINGS_WITH_FULL_LAGS}
    SELECT count(*) AS total_observations, count(DISTINCT location_name) AS location_count,
        count(DISTINCT country) AS country_count, 100 AS feature_count,
        {for_each_column("round_even(avg($), 2) AS avg_$", MAIN_VARIABLES[:4])},
        {for_each_column("round_even($(temperature_celsius), 2) AS $_temperature_celsius", ("max", "min"))},
        round_even(100 * avg(is_outlier_iqr::INT), 3) AS outlier_iqr_pct,
        min(last_updated)::DATE::VARCHAR AS date_range_start, max(last_updated)::DATE::VARCHAR AS date_range_end,
        (SELECT location_name FROM kept GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_observed_location
    FROM kept"""

STEP_COUNTS = f"""
    {_CLEANED_CTE}, filled AS ({IMPUTED_READINGS}),
    sizes AS (
        SELECT (SELECT count(*) FROM readings) AS n_raw,
            (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM filled)) AS n_rows,
            (SELECT count(*) FROM (SELECT DISTINCT location_name, last_updated FROM filled)) AS n_keys,
            (SELECT count(*) FROM cleaned) AS n_clean,
            (SELECT count(*) FROM ({with_outlier_flags("cleaned")}) WHERE is_outlier_iqr) AS n_flagged,
            (SELECT count(*) FROM {_READINGS_WITH_FULL_LAGS}) AS n_kept)
    UNPIVOT (
        SELECT n_raw AS loaded, n_raw - n_rows AS exact_duplicates, n_rows - n_keys AS key_duplicates,
            n_keys - n_clean AS no_time, n_clean AS cleaned, n_flagged AS iqr_flagged,
            n_clean - n_kept AS short_history, n_kept AS processed
        FROM sizes)
    ON COLUMNS(*) INTO NAME step VALUE row_count"""

TRAINING_TABLE = f"""
    {_CLEANED_CTE} SELECT location_name, day, split, * EXCLUDE (location_name, day, split)
    FROM ({features_sql.split(features_sql.feature_matrix_query(_READINGS_WITH_FULL_LAGS))})"""
