"""SQL expressions for parsing time strings and epochs into timestamps, and for deriving calendar features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from stationcast.functions.columns import quote_identifier

# The range of full years that a nanosecond timestamp can represent, so that results also load into pandas.
FIRST_YEAR, LAST_YEAR = 1678, 2261

TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"

# Maps each calendar field to the Spark function that extracts it; day_of_week is 0 for Monday.
CALENDAR_FUNCTIONS = {
    "year": "year",
    "month": "month",
    "day": "day",
    "hour": "hour",
    "day_of_week": "weekday",
    "day_of_year": "dayofyear",
}
READING_CALENDAR_FIELDS = tuple(CALENDAR_FUNCTIONS)
DAILY_CALENDAR_FIELDS = ("day_of_year", "month", "day_of_week")

# Cyclical fields and their periods.
CYCLICAL_PERIODS = {"hour": 24, "day_of_year": 365.25, "month": 12}


def parse_timestamp(column: str) -> str:
    """Parse ``year-month-day hour:minute``, with optional zero padding; invalid or out-of-range values give null."""
    quoted = quote_identifier(column)
    in_range = f"{quoted} >= '{FIRST_YEAR}' AND {quoted} < '{LAST_YEAR + 1}'"
    return f"if({in_range} AND {quoted} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({quoted} AS timestamp_ntz), NULL)"


def epoch_to_timestamp(column: str) -> str:
    """Convert epoch seconds to a UTC timestamp regardless of the session time zone; null if out of range."""
    seconds = quote_identifier(column)
    start_epoch, end_epoch = (
        int((datetime(year, 1, 1) - datetime(1970, 1, 1)).total_seconds())
        for year in (FIRST_YEAR, LAST_YEAR + 1)
    )
    valid_seconds = (
        f"if({seconds} >= {start_epoch} AND {seconds} < {end_epoch}, {seconds}, NULL)"
    )
    return (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {valid_seconds} * INTERVAL '1' SECOND"
    )


def calendar_columns(column: str, fields: Sequence[str]) -> dict[str, str]:
    """Return calendar fields, then sin/cos encodings of the cyclical ones, which keep December close to January."""
    columns = {
        field: f"{CALENDAR_FUNCTIONS[field]}({quote_identifier(column)})"
        for field in fields
    }
    for field, period in CYCLICAL_PERIODS.items():
        if field in fields:
            for trig_func in ("sin", "cos"):
                columns[f"{field}_{trig_func}"] = (
                    f"{trig_func}(2 * pi() * {columns[field]} / {period}D)"
                )
    return columns
