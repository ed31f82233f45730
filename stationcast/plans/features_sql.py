"""DuckDB SQL reference queries for ``features``."""

from collections.abc import Sequence

from stationcast.plans.quality_sql import for_each_column
from stationcast.schemas import COVARIATES, MAIN_VARIABLES

VARIABLES = ("temperature_celsius", *COVARIATES)


def lags(columns: Sequence[str]) -> str:
    return for_each_column(
        "lag($, 1) OVER w AS $_lag_1, lag($, 7) OVER w AS $_lag_7", columns
    )


def rolling(columns: Sequence[str]) -> str:
    statistics = (
        f"avg($) OVER {frame} AS $_roll_mean_{window_size}, coalesce(stddev_samp($) OVER {frame}, 0) AS $_roll_std_{window_size}"
        for window_size in (3, 7)
        for frame in [f"(w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"]
    )
    return for_each_column(", ".join(statistics), columns)


def reading_window(row_id: str) -> str:
    partition_keys = f"location_name, if(location_name IS NULL, {row_id}, 0)"
    return (
        f"WINDOW w AS (PARTITION BY {partition_keys} ORDER BY last_updated, {row_id})"
    )


def _cyclical_encoding(name: str, value_expr: str, period: float) -> str:
    return for_each_column(
        f"$(2 * pi() * {value_expr} / {period}) AS {name}_$", ("sin", "cos")
    )


READING_CALENDAR_COLUMNS = f"""
    {for_each_column('$(last_updated)::INT AS "$"', ("year", "month", "day", "hour"))},
    (isodow(last_updated) - 1)::INT AS day_of_week, dayofyear(last_updated)::INT AS day_of_year,
    {_cyclical_encoding("hour", "hour(last_updated)", 24)}, {_cyclical_encoding("day_of_year", "dayofyear(last_updated)", 365.25)},
    {_cyclical_encoding("month", "month(last_updated)", 12)}"""
_DAILY_CALENDAR_COLUMNS = f"""
    dayofyear(day)::INT AS day_of_year, month(day)::INT AS month, (isodow(day) - 1)::INT AS day_of_week,
    {_cyclical_encoding("day_of_year", "dayofyear(day)", 365.25)}, {_cyclical_encoding("month", "month(day)", 12)}"""


def daily_means_query(source: str, columns: Sequence[str] = VARIABLES) -> str:
    return f"""
        SELECT location_name, last_updated::DATE AS day, count(*) AS reading_count, {for_each_column("avg($) AS $", columns)}
        FROM {source} WHERE location_name IS NOT NULL AND last_updated IS NOT NULL GROUP BY 1, 2"""


def gap_filled_series_query(source: str, columns: Sequence[str] = VARIABLES) -> str:
    fill_template = """coalesce(last_value($ IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
        first_value($ IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS $"""
    return f"""
        WITH means AS ({daily_means_query(source, columns)}),
        calendar AS (
            SELECT location_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
            FROM means GROUP BY 1)
        SELECT location_name, day, coalesce(reading_count, 0) AS reading_count, {for_each_column(fill_template, columns)}
        FROM calendar LEFT JOIN means USING (location_name, day)
        WINDOW w AS (PARTITION BY location_name ORDER BY day)"""


def _with_features(series_query: str, columns: Sequence[str]) -> str:
    return f"""
        SELECT location_name, day, {for_each_column("$", columns)}, {lags(columns)}, {rolling(columns)}, {_DAILY_CALENDAR_COLUMNS}
        FROM ({series_query}) WINDOW w AS (PARTITION BY location_name ORDER BY day)"""


def feature_matrix_query(source: str, columns: Sequence[str] = VARIABLES) -> str:
    return f"FROM ({_with_features(gap_filled_series_query(source, columns), columns)}) WHERE {columns[0]}_lag_7 IS NOT NULL"


def split(daily_query: str) -> str:
    return f"""
        SELECT *,
            if(row_number() OVER (place ORDER BY day DESC) <= (count(*) OVER place + 4) // 5, 'test', 'train') AS split
        FROM ({daily_query}) WINDOW place AS (PARTITION BY location_name) QUALIFY count(*) OVER place >= 2"""


CALENDAR_FEATURES = f"SELECT obs_id, {READING_CALENDAR_COLUMNS} FROM observations"
LAG_FEATURES = f"""
    SELECT obs_id, location_name, last_updated, {lags(MAIN_VARIABLES)} FROM observations {reading_window("obs_id")}"""
ROLLING_FEATURES = f"""
    SELECT obs_id, location_name, last_updated, {rolling(MAIN_VARIABLES)}
    FROM observations {reading_window("obs_id")}"""

DAILY_SERIES = gap_filled_series_query("observations")
WORLD_SERIES = f"""
    SELECT * EXCLUDE (location_name)
    FROM ({gap_filled_series_query("(SELECT * REPLACE ('' AS location_name) FROM observations)")})"""
FEATURE_MATRIX = f"SELECT * {feature_matrix_query('observations')}"
SPLIT_MATRIX = split(FEATURE_MATRIX)
SPLIT_DAYS = (
    f"SELECT location_name, day, temperature_celsius, split FROM ({SPLIT_MATRIX})"
)

_EVENTS = "(SELECT user_id AS location_name, ts AS last_updated, if(isfinite(value), value, NULL) AS value FROM events)"
EVENT_FEATURES = f"SELECT location_name AS user_id, * EXCLUDE (location_name) {feature_matrix_query(_EVENTS, ['value'])}"

_SERIES_WITH_NEXT_DAY = f"""
    WITH days AS (FROM ({DAILY_SERIES}) WHERE temperature_celsius IS NOT NULL)
    FROM days UNION ALL BY NAME
    SELECT location_name, max(day) + 1 AS day, {for_each_column("avg($) AS $", COVARIATES)}
    FROM (FROM days QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY day DESC) <= 7) GROUP BY 1"""
NEXT_DAY_FEATURES = f"""
    SELECT * EXCLUDE (temperature_celsius) FROM ({_with_features(_SERIES_WITH_NEXT_DAY, VARIABLES)})
    WHERE temperature_celsius IS NULL"""

SERIES_READINESS = """
    SELECT * EXCLUDE (n), n - (n + 4) // 5 AS train_days, (n + 4) // 5 AS test_days,
        CASE WHEN observed_days = 0 THEN 'no_temperature' WHEN n = 0 THEN 'too_short'
            WHEN span_days < 100 THEN 'sparse' ELSE 'ready' END AS status
    FROM (
        SELECT location_name, min(last_updated)::DATE AS first_day, max(last_updated)::DATE AS last_day,
            last_day - first_day + 1 AS span_days,
            count(DISTINCT last_updated::DATE) FILTER (temperature_celsius IS NOT NULL) AS observed_days,
            if(observed_days > 0 AND span_days >= 9, span_days - 7, 0) AS n
        FROM observations WHERE location_name IS NOT NULL GROUP BY 1)"""
