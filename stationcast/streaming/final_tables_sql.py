"""DuckDB SQL for the expected contents of each streaming table once all input has been processed."""

from stationcast.plans import (
    anomalies_sql,
    exploration_sql,
    features_sql,
    verification_sql,
)
from stationcast.plans.quality_sql import with_resolved_time
from stationcast.schemas import MAIN_VARIABLES

INGESTED_READINGS = f"""
    SELECT * EXCLUDE (time_source) FROM ({with_resolved_time("new_readings")}) WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_name, last_updated ORDER BY row_no) = 1"""

ALERTS = f"""
    SELECT DISTINCT row_no, column_name, location_name, value, lower_fence, upper_fence
    FROM ({anomalies_sql.unpivot_sensors("new_readings")})
    JOIN ({anomalies_sql.iqr_fences_by("column_name")}) USING (column_name)
    WHERE {anomalies_sql.IS_OUTSIDE_FENCES}"""

DAILY_MEANS = features_sql.daily_means_query("observations")

CURRENT_CONDITIONS = f"""
    SELECT location_name, obs_id, last_updated, country, latitude, longitude, temperature_celsius, precip_mm,
        condition_text, reading_count
    FROM ({exploration_sql.LATEST_READINGS})"""

NEXT_READING_FEATURES = f"""
    SELECT location_name, last_updated, {features_sql.lags(MAIN_VARIABLES)}, {features_sql.rolling(MAIN_VARIABLES)}
    FROM (
        FROM observations UNION ALL BY NAME
        SELECT location_name, max(last_updated) AS last_updated FROM observations GROUP BY 1)
    WHERE location_name IS NOT NULL
    WINDOW w AS (PARTITION BY location_name ORDER BY last_updated, obs_id NULLS LAST) QUALIFY obs_id IS NULL"""

DAILY_ERRORS = f"""
    SELECT model, target_day, count(*) AS location_count, {verification_sql.ERROR_AGGREGATES}
    {verification_sql.SCORED_FORECASTS} GROUP BY 1, 2"""
