"""Jobs that build observation-level features, and the daily series and feature matrices used for forecasting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import quote_identifier, with_sql_columns
from stationcast.functions.lookback import lag_columns, rolling_columns
from stationcast.functions.times import READING_CALENDAR_FIELDS, calendar_columns
from stationcast.operators import daily
from stationcast.operators.windows import with_reading_features
from stationcast.schemas import MAIN_VARIABLES
from stationcast.settings import ForecastSettings, Panel
from stationcast.sources import store
from stationcast.sources.files import materialize, resolve_output_dir
from stationcast.sources.tables import read_table

WEATHER_PANEL = Panel()
MAIN_WEATHER_PANEL = Panel(drivers=MAIN_VARIABLES[1:])
EVENTS_PANEL = Panel(key="user_id", time="ts", row_id="event_id", target="value")


def calendar_features(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Return each observation's calendar fields and their cyclical encodings."""
    columns = calendar_columns(panel.time, READING_CALENDAR_FIELDS)
    return with_sql_columns(
        read_table(spark, data_dir, "observations"), columns
    ).select(quote_identifier(panel.row_id), *columns)


def _select_reading_features(
    observations: DataFrame,
    panel: Panel,
    build_columns: Callable[[Panel, str], dict[str, str]],
) -> DataFrame:
    value_cols = [
        name
        for name in observations.columns
        if name not in (panel.row_id, panel.key, panel.time)
    ]
    return with_reading_features(observations, panel, build_columns).drop(*value_cols)


def lag_features(
    spark: SparkSession, data_dir: str, panel: Panel = MAIN_WEATHER_PANEL
) -> DataFrame:
    """Compute each observation's lag features within its location. Lags are measured in rows here, not days."""
    return _select_reading_features(
        read_table(spark, data_dir, "observations"), panel, lag_columns
    )


def rolling_features(
    spark: SparkSession, data_dir: str, panel: Panel = MAIN_WEATHER_PANEL
) -> DataFrame:
    """Compute rolling means and standard deviations, excluding the current row to avoid target leakage."""
    return _select_reading_features(
        read_table(spark, data_dir, "observations"), panel, rolling_columns
    )


def daily_series(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Return a gap-filled series of daily means for each location."""
    return daily.resample_daily(read_table(spark, data_dir, "observations"), panel)


def world_daily_series(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Return one gap-filled series of global daily means. Locations with more observations carry more weight."""
    return daily.resample_world_daily(
        read_table(spark, data_dir, "observations"), panel
    ).drop(panel.key)


def daily_feature_matrix(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Build the model input: each day's target with its covariate, lag, rolling and calendar features."""
    return daily.build_feature_matrix(daily_series(spark, data_dir, panel), panel)


def custom_panel_features(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    panel: Panel = EVENTS_PANEL,
) -> DataFrame:
    """Build the daily feature matrix for any table, given its key, time and target columns."""
    return daily.build_feature_matrix(
        daily.resample_daily(read_table(spark, data_dir, table), panel), panel
    )


def next_day_features(
    spark: SparkSession, data_dir: str, panel: Panel = WEATHER_PANEL
) -> DataFrame:
    """Build the features for each location's first forecast day, holding covariates at their recent mean."""
    return daily.build_future_features(
        daily_series(spark, data_dir, panel), panel, horizon=1
    ).drop("step", "recent")


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Split each location's days into 'train' and 'test' (the latest), and record locations that can't be split."""
    panel = replace(settings.panel, drivers=())
    daily_means = materialize(
        daily.compute_daily_means(read_table(spark, data_dir, "observations"), panel)
    )
    store.save(
        daily.left_out(daily_means, panel, settings.test_share),
        resolve_output_dir(spark, out_dir, "split"),
        "left_out",
    )
    split_df = daily.with_train_test_split(
        daily.fill_missing_days(daily_means, panel), panel, settings.test_share
    )
    return split_df.filter("split IS NOT NULL").select(
        quote_identifier(panel.key), "day", quote_identifier(panel.target), "split"
    )


def series_readiness(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Classify each location as ready to forecast, too sparse to be reliable, or ineligible."""
    daily_means = daily.compute_daily_means(
        read_table(spark, data_dir, "observations"), settings.panel
    )
    return daily.assess_series_readiness(
        daily_means, settings.panel, settings.test_share
    )
