"""DuckDB SQL reference queries for ``history``."""

from stationcast.plans.features_sql import gap_filled_series_query
from stationcast.plans.quality_sql import with_resolved_time

_ALL_READINGS = "(SELECT 'readings' AS source, * FROM readings UNION ALL SELECT 'new_readings', * FROM new_readings)"

MERGED_READINGS = f"""
    SELECT * EXCLUDE (time_source) FROM ({with_resolved_time(_ALL_READINGS)}) WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_name, last_updated ORDER BY source != 'readings', row_no) = 1"""

MERGED_DAILY_SERIES = gap_filled_series_query(f"({MERGED_READINGS})")
