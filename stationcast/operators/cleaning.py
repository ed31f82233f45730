"""Deduplication, timestamp parsing and validation of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from stationcast.functions.columns import aggregate, quote_identifier, with_sql_columns
from stationcast.functions.times import epoch_to_timestamp, parse_timestamp
from stationcast.operators.imputation import fill_all
from stationcast.operators.joins import lookup_join
from stationcast.operators.ordering import first_per_key
from stationcast.settings import Panel, PreparationSettings
from stationcast.sources.files import materialize


def deduplicate_readings(readings: DataFrame, panel: Panel) -> DataFrame:
    """Keep the first ingested row per location and raw time string, using exact, null-safe comparison."""
    return first_per_key(
        readings, [panel.key, panel.time], quote_identifier(panel.row_id)
    )


def deduplicate_with_counts(
    readings: DataFrame, panel: Panel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate like ``deduplicate_readings``, adding counts of ``copies`` and distinct ``versions`` per key.

    Duplicates are detected from the keys and a content hash, so ``readings`` is computed once and shuffled at most once.
    Versions are compared on all columns except the row id. If ``keep`` is given, only those input columns,
    the keys and the row id are returned.
    """
    row_id = quote_identifier(panel.row_id)
    output_columns = {panel.row_id, panel.key, panel.time, *(keep or readings.columns)}
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = ", ".join(
        f"{quote_identifier(name)} IS NULL, {quote_identifier(name)}"
        for name in readings.columns
        if name != panel.row_id
    )
    projection = (
        quote_identifier(name) for name in readings.columns if name in output_columns
    )
    hashed = materialize(
        readings.selectExpr(*projection, f"xxhash64({hash_inputs}) AS _content")
    )
    keyed = with_sql_columns(
        hashed,
        {
            "_key": f"struct({quote_identifier(panel.key)}, {quote_identifier(panel.time)})"
        },
    )
    aggregations = {
        "_first": f"min({row_id})",
        "copies": "count(*)",
        "versions": "count(DISTINCT _content)",
    }
    duplicate_keys = materialize(
        aggregate(keyed, ["_key"], aggregations).filter("copies > 1")
    )
    # The join key already contains the location and time, so drop those columns and restore them after the join.
    deduplicated = lookup_join(
        keyed.drop(panel.key, panel.time, "_content"), duplicate_keys, ["_key"]
    )
    deduplicated = deduplicated.filter(f"_first IS NULL OR _first = {row_id}").select(
        "*", "_key.*"
    )
    return deduplicated.select(
        *map(quote_identifier, hashed.columns[:-1]), "copies", "versions"
    ).fillna(1, ["copies", "versions"])


# Aggregates over the output of `deduplicate_with_counts`: rows loaded, and duplicates removed by type.
DUPLICATE_COUNTS = {
    "loaded": "coalesce(sum(copies), 0)",
    "exact_duplicates": "coalesce(sum(copies - versions), 0)",
    "key_duplicates": "coalesce(sum(versions - 1), 0)",
}


def with_timestamps(readings: DataFrame, settings: PreparationSettings) -> DataFrame:
    """Convert the time column to a timestamp, falling back to the epoch column if it can't be parsed.

    Adds ``time_source``, either 'text' or 'epoch'. If neither is valid, it and the time are null.
    """
    time_column = settings.panel.time
    is_string = isinstance(readings.schema[time_column].dataType, StringType)
    from_text = (
        parse_timestamp(time_column)
        if is_string
        else f"cast({quote_identifier(time_column)} AS timestamp_ntz)"
    )
    from_epoch = (
        epoch_to_timestamp(settings.epoch)
        if settings.epoch in readings.columns
        else "NULL"
    )
    source = f"CASE WHEN {from_text} IS NOT NULL THEN 'text' WHEN ({from_epoch}) IS NOT NULL THEN 'epoch' END"
    return with_sql_columns(
        readings,
        {time_column: f"coalesce({from_text}, {from_epoch})", "time_source": source},
    )


def clean(readings: DataFrame, settings: PreparationSettings) -> DataFrame:
    """Impute missing values, deduplicate and parse timestamps, in that order; drop rows without a valid timestamp."""
    timestamped = with_timestamps(
        deduplicate_readings(fill_all(readings, settings.panel), settings.panel),
        settings,
    )
    return timestamped.filter("time_source IS NOT NULL").drop("time_source")


def split_valid_and_rejected(
    readings: DataFrame, settings: PreparationSettings
) -> tuple[DataFrame, DataFrame]:
    """Return valid readings with parsed timestamps, and those lacking a location or time, unchanged, with a ``reason``."""
    panel = settings.panel
    timestamped = with_timestamps(
        with_sql_columns(readings, {"_time_text": quote_identifier(panel.time)}),
        settings,
    )
    reason = f"CASE WHEN {quote_identifier(panel.key)} IS NULL THEN 'no_location' WHEN time_source IS NULL THEN 'no_time' END"
    validated = with_sql_columns(timestamped, {"reason": reason})
    columns = list(map(quote_identifier, readings.columns))
    rejected = with_sql_columns(
        validated.filter("reason IS NOT NULL"), {panel.time: "_time_text"}
    )
    return validated.filter("reason IS NULL").select(*columns), rejected.select(
        *columns, "reason"
    )
