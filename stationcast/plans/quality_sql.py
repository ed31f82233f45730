"""DuckDB SQL equivalents of the ``quality`` plans."""

from collections.abc import Iterable

from stationcast.schemas import FEED_FIELDS, MEASUREMENTS

_NUMERIC_COLUMNS = ("last_updated_epoch", *MEASUREMENTS)
_STRING_COLUMNS = (
    "country",
    "last_updated",
    "condition_text",
    "wind_direction",
    "moon_phase",
)


def for_each_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``$`` with the column name, and join the results."""
    return separator.join(template.replace("$", name) for name in columns)


def with_resolved_time(source: str) -> str:
    """Build a query that parses ``last_updated``, adds ``time_source`` and drops rows without a valid timestamp."""
    timestamp_args = ", ".join(
        f"try_cast(parts[{index}] AS INT)" for index in range(1, 6)
    )
    return rf"""
        SELECT * EXCLUDE (parts, from_text, from_epoch) REPLACE (coalesce(from_text, from_epoch) AS last_updated),
            if(from_text IS NULL, 'epoch', 'text') AS time_source
        FROM (
            SELECT *, regexp_split_to_array(last_updated, '[- :]') AS parts,
                CASE WHEN regexp_full_match(last_updated, '\d{{4}}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d')
                    AND parts[1] BETWEEN '1678' AND '2261' THEN try(make_timestamp({timestamp_args}, 0)) END AS from_text,
                CASE WHEN last_updated_epoch >= epoch(DATE '1678-01-01')
                    AND last_updated_epoch < epoch(DATE '2262-01-01')
                    THEN make_timestamp(last_updated_epoch * 1000000) END AS from_epoch
            FROM {source})
        WHERE coalesce(from_text, from_epoch) IS NOT NULL"""


def _impute_numeric_query(source: str) -> str:
    location_median_template = "coalesce($, if(location_name IS NULL, NULL, median($) OVER (PARTITION BY location_name))) AS $"
    return f"""
        SELECT * EXCLUDE (given_epoch)
            REPLACE (coalesce(given_epoch, floor(last_updated_epoch)::BIGINT) AS last_updated_epoch)
        FROM (
            SELECT * REPLACE ({for_each_column("coalesce($, median($) OVER ()) AS $", _NUMERIC_COLUMNS)})
            FROM (SELECT last_updated_epoch AS given_epoch, * REPLACE ({for_each_column(location_median_template, _NUMERIC_COLUMNS)}) FROM {source}))"""


def _impute_categorical_query(source: str) -> str:
    mode_template = """coalesce($, (
        SELECT $ FROM {table} other WHERE $ IS NOT NULL {also} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS $"""
    location_filter = "AND other.location_name = named.location_name"
    return f"""
        WITH given AS MATERIALIZED (FROM {source}),
        named AS MATERIALIZED (SELECT * REPLACE ({for_each_column(mode_template.format(table="given", also=""), ["location_name"])})
            FROM given),
        local AS MATERIALIZED (SELECT * REPLACE ({for_each_column(mode_template.format(table="named", also=location_filter), _STRING_COLUMNS)}) FROM named)
        SELECT * REPLACE ({for_each_column(mode_template.format(table="local", also=""), _STRING_COLUMNS)}) FROM local"""


_MISSING_COUNT_TEMPLATE = "SELECT '$' AS column_name, count(*) - count($) AS missing_count, count(*) AS total FROM readings"
MISSING_VALUES = f"""
    SELECT column_name, missing_count, 100 * missing_count / total AS missing_pct,
        (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS position
    FROM ({for_each_column(_MISSING_COUNT_TEMPLATE, FEED_FIELDS, " UNION ALL ")}) WHERE missing_count > 0"""

COLUMN_STATISTICS = for_each_column(
    """SELECT '$' AS column_name, count($) AS value_count, avg($) AS mean, stddev_samp($) AS std, min($) AS minimum,
        quantile_cont($, 0.25) AS q25, quantile_cont($, 0.5) AS q50, quantile_cont($, 0.75) AS q75, max($) AS maximum
    FROM readings""",
    MEASUREMENTS,
    " UNION ALL ",
)

IMPUTED_NUMERIC = f"SELECT row_no, location_name, {for_each_column('$', _NUMERIC_COLUMNS)} FROM ({_impute_numeric_query('readings')})"
IMPUTED_CATEGORICAL = f"SELECT row_no, location_name, {for_each_column('$', _STRING_COLUMNS)} FROM ({_impute_categorical_query('readings')})"
IMPUTED_READINGS = _impute_categorical_query(f"({_impute_numeric_query('readings')})")

_IS_FIRST_OCCURRENCE = (
    "row_no = min(row_no) OVER (PARTITION BY location_name, last_updated)"
)
DEDUPLICATED_READINGS = f"""
    SELECT *, count(*) OVER (PARTITION BY location_name, last_updated) AS copies FROM readings QUALIFY {_IS_FIRST_OCCURRENCE}"""

READING_TIMES = f"SELECT row_no, location_name, last_updated, time_source FROM ({with_resolved_time('readings')})"
CLEAN_READINGS = f"SELECT * EXCLUDE (time_source) FROM ({with_resolved_time(f'(FROM ({IMPUTED_READINGS}) QUALIFY {_IS_FIRST_OCCURRENCE})')})"
