"""Resampling of irregular readings to gap-free daily series, with feature generation and train/test splitting.

Readings are first reduced to one row per location and day, with partial aggregation before the
shuffle. All later windows run over daily rows, so high-volume locations don't cause data skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stationcast.functions.columns import aggregate, quote_identifier, with_sql_columns
from stationcast.functions.lookback import (
    daily_window_spec,
    daily_feature_columns,
    feature_names,
)
from stationcast.session import get_shuffle_parallelism
from stationcast.settings import Panel
from stationcast.sources.files import materialize

WORLD = "world"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Shorter series have too few test days for reliable scores and weights.
MIN_RELIABLE_DAYS = 100


def compute_daily_means(readings: DataFrame, panel: Panel) -> DataFrame:
    """Compute ``reading_count`` and each variable's mean per location and observed ``day``. Supports streaming."""
    variables = panel.within(readings.columns).variables
    key = quote_identifier(panel.key)
    time = quote_identifier(panel.time)
    dated = readings.filter(f"{key} IS NOT NULL AND {time} IS NOT NULL").selectExpr(
        key, f"date({time}) AS day", *map(quote_identifier, variables)
    )
    mean_columns = {
        name: f"avg(double({quote_identifier(name)}))" for name in variables
    }
    return aggregate(
        dated, [panel.key, "day"], {"reading_count": "count(*)", **mean_columns}
    )


def repartition_by_series(df: DataFrame, panel: Panel) -> DataFrame:
    """Repartition by series key once for all downstream windows, using all cores even for small inputs."""
    return df.repartition(
        get_shuffle_parallelism(df.sparkSession), quote_identifier(panel.key)
    )


def fill_missing_days(daily_means: DataFrame, panel: Panel) -> DataFrame:
    """Fill gaps in the output of ``compute_daily_means``: forward-fill values, then backfill leading nulls.

    Each observed day is exploded up to the next one, which avoids building and joining a calendar table.
    """
    variables = panel.within(daily_means.columns).variables
    window_spec = daily_window_spec(panel)
    filled_columns = {
        name: f"coalesce(last({quote_identifier(name)}, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING),"
        f" first({quote_identifier(name)}, true) OVER ({window_spec} {UNBOUNDED_FRAME}))"
        for name in variables
    }
    gap_column = {
        "_gap": f"coalesce(datediff(lead(day) OVER ({window_spec}), day) - 1, 0)"
    }
    observed = with_sql_columns(
        repartition_by_series(daily_means, panel), filled_columns | gap_column
    )
    return with_sql_columns(
        observed, {"_after": "explode(sequence(0, _gap))"}
    ).selectExpr(
        quote_identifier(panel.key),
        "date_add(day, _after) AS day",
        "if(_after = 0, reading_count, 0) AS reading_count",
        *map(quote_identifier, variables),
    )


def resample_daily(readings: DataFrame, panel: Panel) -> DataFrame:
    """Resample to one row per location and calendar day, from the location's first reading to its last."""
    return fill_missing_days(compute_daily_means(readings, panel), panel)


def resample_world_daily(readings: DataFrame, panel: Panel) -> DataFrame:
    """Resample like ``resample_daily``, treating all readings, including those with no location, as one series."""
    return fill_missing_days(
        materialize(
            compute_daily_means(readings.withColumn(panel.key, lit(WORLD)), panel)
        ),
        panel,
    )


def with_features(daily: DataFrame, panel: Panel) -> DataFrame:
    """Add lag, rolling and calendar features to a gap-free daily series, in one window pass."""
    return with_sql_columns(
        daily.drop("reading_count"), daily_feature_columns(panel.within(daily.columns))
    )


def build_feature_matrix(daily: DataFrame, panel: Panel) -> DataFrame:
    """Add all features and keep the days on which the target's longest lag is not null."""
    return with_features(daily, panel).filter(
        f"{quote_identifier(f'{panel.target}_lag_{max(panel.lags)}')} IS NOT NULL"
    )


def held_out_count(days_sql: str, test_share: float) -> str:
    """Return SQL for the number of test days, rounded up. Uses decimals, as float error could round 20% of 15 up to 4."""
    return f"bigint(ceil(({days_sql}) * {Decimal(str(test_share)):f}))"


def _with_split_positions(
    daily: DataFrame, panel: Panel, test_share: float
) -> DataFrame:
    """Add ``_usable`` (the day number after the warm-up) and ``_train_days``, dropping series that can't be split."""
    window_spec = daily_window_spec(panel)
    warm_up = max(panel.lags)
    usable_days = f"count(*) OVER ({window_spec} {UNBOUNDED_FRAME}) - {warm_up}"
    numbered = with_sql_columns(
        daily.filter(f"{quote_identifier(panel.target)} IS NOT NULL"),
        {
            "_usable": f"row_number() OVER ({window_spec}) - {warm_up}",
            "_train_days": usable_days,
        },
    )
    numbered = with_sql_columns(
        numbered,
        {"_train_days": f"_train_days - {held_out_count('_train_days', test_share)}"},
    )
    return numbered.filter("_train_days > 0")


def with_train_test_split(
    daily: DataFrame, panel: Panel, test_share: float
) -> DataFrame:
    """Add ``split``: 'test' for each series' latest days, 'train' for earlier ones, null during the lag warm-up.

    Series with no target values, or too short to have a training day, are excluded.
    """
    split = (
        "CASE WHEN _usable > _train_days THEN 'test' WHEN _usable > 0 THEN 'train' END"
    )
    return with_sql_columns(
        _with_split_positions(daily, panel, test_share), {"split": split}
    ).drop("_usable", "_train_days")


def build_held_out_features(
    daily: DataFrame, panel: Panel, test_share: float
) -> DataFrame:
    """Return the test rows of ``build_feature_matrix``, dropping days outside their lookback before computing features."""
    test_with_lookback = _with_split_positions(daily, panel, test_share).filter(
        f"_usable > _train_days - {panel.lookback}"
    )
    return (
        with_features(test_with_lookback, panel)
        .filter("_usable > _train_days")
        .drop("_usable", "_train_days")
    )


def assess_series_readiness(
    daily_means: DataFrame, panel: Panel, test_share: float
) -> DataFrame:
    """Return each series' date range, train and test day counts, and ``status``, given ``compute_daily_means`` output."""
    date_ranges = aggregate(
        daily_means,
        [panel.key],
        {
            "first_day": "min(day)",
            "last_day": "max(day)",
            "span_days": "datediff(max(day), min(day)) + 1L",
            "observed_days": f"count_if(reading_count > 0 AND {quote_identifier(panel.target)} IS NOT NULL)",
        },
    )
    usable_days = f"span_days - {max(panel.lags)}"
    test_days = held_out_count(usable_days, test_share)
    can_split = f"observed_days > 0 AND {usable_days} > {test_days}"
    status = f"""CASE WHEN observed_days = 0 THEN 'no_temperature' WHEN NOT ({can_split}) THEN 'too_short'
        WHEN span_days < {MIN_RELIABLE_DAYS} THEN 'sparse' ELSE 'ready' END"""
    return with_sql_columns(
        date_ranges,
        {
            "train_days": f"if({can_split}, {usable_days} - {test_days}, 0)",
            "test_days": f"if({can_split}, {test_days}, 0)",
            "status": status,
        },
    )


def left_out(daily_means: DataFrame, panel: Panel, test_share: float) -> DataFrame:
    """Return the series ``with_train_test_split`` excludes, each with a ``reason``, given ``compute_daily_means`` output."""
    excluded = assess_series_readiness(daily_means, panel, test_share).filter(
        "train_days = 0"
    )
    return excluded.selectExpr(
        quote_identifier(panel.key), "span_days", "status AS reason"
    )


def get_latest_days(daily: DataFrame, panel: Panel, n_days: int) -> DataFrame:
    """Return the latest ``n_days`` days of each series; ``days_ago`` is 0 on the most recent."""
    days_ago = (
        f"datediff(max(day) OVER ({daily_window_spec(panel)} {UNBOUNDED_FRAME}), day)"
    )
    return with_sql_columns(daily, {"days_ago": days_ago}).filter(
        f"days_ago < {n_days}"
    )


def build_future_features(daily: DataFrame, panel: Panel, horizon: int) -> DataFrame:
    """Build features for the next ``horizon`` days of each series with target values, numbered by ``step``.

    Future driver values are unknown, so each is held at its recent mean. Target features are only
    complete at step 1; the forecast computes later ones from ``recent``, the preceding target
    values, oldest first.
    """
    panel = panel.within(daily.columns)
    window_spec = daily_window_spec(panel)
    target = quote_identifier(panel.target)
    history = get_latest_days(
        daily.filter(f"{target} IS NOT NULL"), panel, panel.lookback
    )
    rolling_window = f"OVER ({window_spec} ROWS {max(panel.windows) - 1} PRECEDING)"
    driver_means = {
        f"_held_{i}": f"avg({quote_identifier(name)}) {rolling_window}"
        for i, name in enumerate(panel.drivers)
    }
    extended = with_sql_columns(
        with_sql_columns(history, driver_means).withColumn(
            "step", expr(f"explode(sequence(0, if(days_ago = 0, {horizon}, 0)))")
        ),
        {
            "day": "date_add(day, step)",
            panel.target: f"if(step = 0, {target}, NULL)",
            **{
                name: f"if(step = 0, {quote_identifier(name)}, _held_{i})"
                for i, name in enumerate(panel.drivers)
            },
        },
    )
    target_lags = ", ".join(
        f"lag({target}, {lag}) OVER ({window_spec})"
        for lag in range(panel.lookback, 0, -1)
    )
    future_features = with_sql_columns(
        extended, daily_feature_columns(panel) | {"recent": f"array({target_lags})"}
    ).filter("step > 0")
    return future_features.select(
        quote_identifier(panel.key),
        "step",
        "day",
        *map(quote_identifier, feature_names(panel)),
        "recent",
    )
