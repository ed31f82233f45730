"""Readers for input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import non_finite_as_null, quote_identifier
from stationcast.sources import files

# Spark also reads a quoted empty field as null unless ``nullValue`` is set to something else.
NULL_SENTINEL = "\0"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, converting NaN and infinite values to null."""
    files.require_path(spark, path, "Parquet table")
    return non_finite_as_null(spark.read.parquet(path))


def read_processed_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a processed table from CSV with a header. An empty field is null, and ``""`` is an empty string.

    Columns missing from ``column_types`` require an extra scan for schema inference. With ``multi_line``, strings
    may contain newlines, but each file is read by a single task.
    """
    files.require_path(spark, path, "CSV table")
    column_types = (
        {"last_updated": "timestamp_ntz"} if column_types is None else column_types
    )
    options = {
        "header": True,
        "escape": '"',
        "nullValue": NULL_SENTINEL,
        "multiLine": multi_line,
    }
    csv_schema = spark.read.options(**options).csv(path).schema
    column_names = [name.lower().replace(".", "_") for name in csv_schema.names]
    if not column_types.keys() >= set(column_names):
        csv_schema = (
            spark.read.options(**options, inferSchema=True, preferDate=False)
            .csv(path)
            .schema
        )
    # Read all columns as strings and then cast, because parsed timestamps would be shifted by the session time zone.
    raw_df = (
        spark.read.options(**options, enforceSchema=False).csv(path).toDF(*column_names)
    )
    typed_columns = (
        raw_df[quote_identifier(name)].cast(column_types.get(name, field.dataType))
        for name, field in zip(column_names, csv_schema)
    )
    return non_finite_as_null(raw_df.select(*typed_columns))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name))
