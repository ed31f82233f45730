"""DuckDB SQL reference queries for ``exploration``."""

from stationcast.plans.quality_sql import for_each_column
from stationcast.schemas import AIR_QUALITY, HISTOGRAM_VARIABLES, MAIN_VARIABLES

LOCATIONS = """
    SELECT location_name, row_number() OVER (ORDER BY location_name) AS position, count(*) AS observation_count,
        count(*) OVER () AS location_count,
        row_number() OVER (ORDER BY count(*) DESC, location_name) = 1 AS is_most_observed
    FROM observations WHERE location_name IS NOT NULL GROUP BY 1"""

_UNPIVOT_TEMPLATE = "SELECT obs_id, '$' AS variable, $ AS x FROM observations"
HISTOGRAMS = f"""
    WITH points AS (FROM ({for_each_column(_UNPIVOT_TEMPLATE, HISTOGRAM_VARIABLES, " UNION ALL ")}) WHERE x IS NOT NULL),
    ranges AS (SELECT variable, min(x) AS lo, max(x) AS hi, avg(x) AS variable_mean FROM points GROUP BY 1),
    counts AS (
        SELECT variable, if(hi = lo, 0, least(49, floor(50 * (x - lo) / (hi - lo) + 1e-9)))::INT AS bin, count(*) AS n
        FROM points JOIN ranges USING (variable) GROUP BY ALL)
    SELECT variable, bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
        coalesce(n, 0) AS row_count, variable_mean
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (variable, bin)"""

_TEMPERATURE_AGGREGATES = "count(temperature_celsius) AS value_count, avg(temperature_celsius) AS mean_temperature"


def _trend_query(unit: str, period_expr: str) -> str:
    return f"""
        WITH dated AS (SELECT date_trunc('{unit}', last_updated) AS period, temperature_celsius FROM observations)
        SELECT {period_expr}, {_TEMPERATURE_AGGREGATES}
        FROM (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 {unit})) AS period FROM dated)
        LEFT JOIN dated USING (period) GROUP BY 1"""


DAILY_TREND = _trend_query("day", "period::DATE AS day")
MONTHLY_TREND = _trend_query("month", "last_day(period) AS month_end")

SEASONAL_PROFILE = f"""
    SELECT month(last_updated)::INT AS month, strftime(last_updated, '%b') AS month_name, {_TEMPERATURE_AGGREGATES},
        stddev_samp(temperature_celsius) AS std_temperature,
        mean_temperature - std_temperature AS band_low, mean_temperature + std_temperature AS band_high
    FROM observations GROUP BY 1, 2"""

LATEST_READINGS = """
    SELECT *, count(*) OVER (PARTITION BY location_name) AS reading_count
    FROM observations WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY last_updated DESC, obs_id) = 1"""

MAP_MARKERS = f"""
    SELECT location_name, obs_id, country, latitude, longitude, last_updated, temperature_celsius, condition_text,
        quantile_cont(temperature_celsius, 0.05) OVER () AS q05,
        quantile_cont(temperature_celsius, 0.95) OVER () AS q95,
        CASE WHEN temperature_celsius IS NULL THEN NULL WHEN q05 = q95 THEN 0.5
            ELSE greatest(0, least(1, (temperature_celsius - q05) / (q95 - q05))) END AS colour_ratio,
        avg(latitude) OVER () AS centre_latitude, avg(longitude) OVER () AS centre_longitude
    FROM ({LATEST_READINGS})"""

HEATMAP_WEIGHTS = for_each_column(
    f"""SELECT location_name, '$' AS variable, latitude, longitude, $ AS value, $ - min($) OVER () + 1e-6 AS weight
    FROM ({LATEST_READINGS})""",
    ("temperature_celsius", "precip_mm"),
    " UNION ALL ",
)

CORRELATIONS = f"""
    WITH points AS ({for_each_column(_UNPIVOT_TEMPLATE, AIR_QUALITY + MAIN_VARIABLES[:4], " UNION ALL ")})
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(a.x + b.x) AS pair_count,
        if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation,
        a.variable LIKE 'air%' AND b.variable NOT LIKE 'air%' AS is_air_weather
    FROM points a JOIN points b USING (obs_id) GROUP BY a.variable, b.variable"""

STRONGEST_PAIRS = " UNION ALL ".join(
    f"""(
        SELECT '{direction}' AS direction, variable_a AS air_quality_column, variable_b AS weather_column, correlation
        FROM ({CORRELATIONS}) WHERE is_air_weather AND correlation IS NOT NULL
        ORDER BY round(correlation, 9) {order}, 2, 3 LIMIT 1)"""
    for direction, order in (("positive", "DESC"), ("negative", "ASC"))
)
