"""Individual profiling and cleaning steps for the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, NumericType, StringType

from stationcast.functions.columns import (
    aggregate,
    get_columns_of_type,
    get_existing_columns,
    quote_identifier,
)
from stationcast.operators import cleaning, imputation, profiling
from stationcast.schemas import GASES, SENSORS
from stationcast.settings import PreparationSettings
from stationcast.sources import store
from stationcast.sources.files import resolve_output_dir
from stationcast.sources.tables import read_table

DEFAULTS = PreparationSettings()


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column, to help decide whether imputation is reasonable."""
    return profiling.missing_values(read_table(spark, data_dir, "readings"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for every measurement column."""
    readings = read_table(spark, data_dir, "readings")
    return profiling.describe(readings, get_columns_of_type(readings, DoubleType))


def impute_numeric(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = DEFAULTS
) -> DataFrame:
    """Impute numeric columns with medians, which are robust to outliers from storms and faulty sensors."""
    panel = settings.panel
    imputed_df = imputation.fill_numbers(read_table(spark, data_dir, "readings"), panel)
    return imputed_df.select(
        *map(
            quote_identifier,
            dict.fromkeys(
                [panel.row_id, panel.key, *get_columns_of_type(imputed_df, NumericType)]
            ),
        )
    )


def impute_categorical(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = DEFAULTS
) -> DataFrame:
    """Impute string columns with the per-location mode."""
    imputed_df = imputation.fill_texts(
        read_table(spark, data_dir, "readings"), settings.panel
    )
    return imputed_df.select(
        *map(
            quote_identifier,
            dict.fromkeys(
                [settings.panel.row_id, *get_columns_of_type(imputed_df, StringType)]
            ),
        )
    )


def location_medians_approx(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = DEFAULTS
) -> DataFrame:
    """Compute the approximate median of every sensor per location in a single pass."""
    readings = read_table(spark, data_dir, "readings")
    return imputation.approximate_medians(
        readings, settings.panel.key, get_existing_columns(readings, SENSORS + GASES)
    )


def deduplicate_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: PreparationSettings = DEFAULTS,
) -> DataFrame:
    """Keep the first record per location and timestamp string, and save counts of exact and conflicting duplicates."""
    output_dir = resolve_output_dir(spark, out_dir, "deduplicate")
    deduplicated_df = cleaning.deduplicate_with_counts(
        read_table(spark, data_dir, "readings"), settings.panel
    )
    deduplicated_df = store.save(deduplicated_df, output_dir, "first_deliveries")
    store.save(
        aggregate(deduplicated_df, [], cleaning.DUPLICATE_COUNTS),
        output_dir,
        "duplicate_report",
    )
    return deduplicated_df.drop("versions")


def resolve_reading_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: PreparationSettings = DEFAULTS,
) -> DataFrame:
    """Return each reading's timestamp and its source, and save counts of epoch fallbacks and dropped rows."""
    panel = settings.panel
    timestamped_df = cleaning.with_timestamps(
        read_table(spark, data_dir, "readings"), settings
    )
    count_exprs = {
        "from_text": "count_if(time_source = 'text')",
        "from_epoch": "count_if(time_source = 'epoch')",
        "dropped": "count_if(time_source IS NULL)",
    }
    store.save(
        aggregate(timestamped_df, [], count_exprs),
        resolve_output_dir(spark, out_dir, "times"),
        "time_report",
    )
    return timestamped_df.filter("time_source IS NOT NULL").select(
        *map(quote_identifier, [panel.row_id, panel.key, panel.time]), "time_source"
    )


def clean_readings(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = DEFAULTS
) -> DataFrame:
    """Return the imputed, deduplicated and timestamped readings that are the input to preparation."""
    return cleaning.clean(read_table(spark, data_dir, "readings"), settings)
