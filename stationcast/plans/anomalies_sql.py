"""DuckDB SQL reference queries for the IQR fence results of ``anomalies``."""

from stationcast.plans.quality_sql import for_each_column
from stationcast.schemas import SENSORS

IS_OUTSIDE_FENCES = "(value < lower_fence - 1e-9 OR value > upper_fence + 1e-9)"


def unpivot_sensors(source: str) -> str:
    return for_each_column(
        f"SELECT row_no, '$' AS column_name, location_name, $ AS value FROM {source}",
        SENSORS,
        " UNION ALL ",
    )


def iqr_fences_by(group_keys: str) -> str:
    return f"""
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (
            SELECT {group_keys}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
            FROM ({unpivot_sensors("readings")}) GROUP BY ALL)"""


def with_outlier_flags(source: str) -> str:
    q1 = "quantile_cont($, 0.25) OVER ()"
    q3 = "quantile_cont($, 0.75) OVER ()"
    is_outlier = f"$ < {q1} - 1.5 * ({q3} - {q1}) - 1e-9 OR $ > {q3} + 1.5 * ({q3} - {q1}) + 1e-9"
    return f"""
        SELECT *, {for_each_column("$_outlier_iqr", SENSORS, " OR ")} AS is_outlier_iqr
        FROM (SELECT *, {for_each_column(f"coalesce({is_outlier}, false) AS $_outlier_iqr", SENSORS)} FROM {source})"""


GLOBAL_FENCES = f"""
    SELECT column_name, q1, q3, lower_fence, upper_fence, count(*) FILTER {IS_OUTSIDE_FENCES} AS outlier_count
    FROM ({iqr_fences_by("column_name")}) JOIN ({unpivot_sensors("readings")}) USING (column_name) GROUP BY ALL"""

OUTLIER_FLAGS = (
    f"SELECT row_no, COLUMNS('outlier_iqr') FROM ({with_outlier_flags('readings')})"
)

LOCAL_OUTLIERS = f"""
    SELECT row_no, column_name, location_name, value, lower_fence, upper_fence
    FROM ({unpivot_sensors("readings")})
    JOIN ({iqr_fences_by("column_name, location_name")}) USING (column_name, location_name)
    WHERE {IS_OUTSIDE_FENCES}"""
