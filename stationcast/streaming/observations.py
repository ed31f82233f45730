"""Streaming jobs over timestamped observations: daily means, current conditions and next-reading features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast import schemas
from stationcast.functions.columns import (
    quote_identifier,
    quote_identifiers,
    with_sql_columns,
)
from stationcast.functions.lookback import lookback_columns
from stationcast.operators.charts import latest_readings
from stationcast.operators.daily import compute_daily_means
from stationcast.operators.ordering import top_n_per_key
from stationcast.settings import Panel
from stationcast.sources.files import resolve_output_dir
from stationcast.sources.keyed import KeyedTable
from stationcast.sources.tables import table_path
from stationcast.streaming.runner import start_foreach_batch, replay_as_stream

CONDITION_COLUMNS = (
    "country",
    *schemas.COORDINATES,
    "temperature_celsius",
    "precip_mm",
    "condition_text",
)
LOCATION_PARTITIONS = 16


def _location_keyed_table(spark: SparkSession, path: str, panel: Panel) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        [panel.key],
        f"pmod(xxhash64({quote_identifier(panel.key)}), {LOCATION_PARTITIONS})",
    )


class DailyMeansJob:
    """Maintains daily means per location in ``table``. Streaming state is a few running sums per location and day."""

    def __init__(self, spark: SparkSession, folder: str, panel: Panel = Panel()):
        self.folder, self.panel = folder, panel
        self.table = KeyedTable(spark, f"{folder}/day_means", [panel.key, "day"], "day")

    def start(
        self, observations_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        means_df = compute_daily_means(observations_df, self.panel)
        return start_foreach_batch(
            means_df,
            self.folder,
            lambda batch_df, _: self.table.upsert(batch_df),
            trigger_interval,
        )


class CurrentConditionsJob:
    """Maintains the latest reading per location in ``table``. Streaming state is that reading and a row count."""

    def __init__(self, spark: SparkSession, folder: str, panel: Panel = Panel()):
        self.folder, self.panel = folder, panel
        self.table = _location_keyed_table(spark, f"{folder}/current_conditions", panel)

    def start(
        self, observations_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        latest_df = latest_readings(
            observations_df, self.panel, [self.panel.time, *CONDITION_COLUMNS]
        )
        return start_foreach_batch(
            latest_df,
            self.folder,
            lambda batch_df, _: self.table.upsert(batch_df),
            trigger_interval,
        )


class NextReadingFeaturesJob:
    """Maintains the lag and rolling features for each location's next reading in ``table``.

    The readings used to compute them are stored in the ``tail`` column. A stateful operator would shuffle
    all rows of a skewed location to one task; here each task shuffles only its latest few rows per location.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        panel: Panel = Panel(drivers=schemas.MAIN_VARIABLES[1:]),
    ):
        self.folder, self.panel = folder, panel
        self.table = _location_keyed_table(spark, f"{folder}/next_features", panel)

    def start(
        self, observations_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            observations_df, self.folder, self._update, trigger_interval
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        panel = self.panel.within(batch_df.columns)
        key, time, row_id = map(quote_identifier, (panel.key, panel.time, panel.row_id))
        reading_columns = [panel.time, panel.row_id, *panel.variables]
        readings_df = batch_df.filter(f"{key} IS NOT NULL").select(
            key, *map(quote_identifier, reading_columns)
        )
        if self.table.exists():
            existing_df = self.table.read().join(
                readings_df.select(key).distinct(), panel.key, "semi"
            )
            readings_df = readings_df.unionByName(
                existing_df.selectExpr(key, "inline(tail)")
            )
        recent_df = top_n_per_key(
            readings_df,
            [panel.key],
            f"{time} DESC, {row_id} DESC",
            panel.lookback,
            "age",
        )

        # Duplicate the latest reading as a placeholder for the next one. This is safe because features exclude the current row.
        extended_df = with_sql_columns(
            recent_df,
            {"is_next": "explode(if(age = 1, array(false, true), array(false)))"},
        )
        window_spec = f"PARTITION BY {key} ORDER BY {time}, {row_id}, is_next"
        preceding_window = (
            f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        tail_expr = f"collect_list(struct({quote_identifiers(reading_columns)})) OVER ({preceding_window})"
        column_exprs = lookback_columns(panel, window_spec) | {"tail": tail_expr}
        features_df = (
            with_sql_columns(extended_df, column_exprs)
            .filter("is_next")
            .select(key, time, *map(quote_identifier, column_exprs))
        )
        # Use the batch ID as an idempotency key: merging a batch twice would duplicate its rows in ``tail``.
        self.table.upsert(features_df, label=f"batch-{batch_id}")


def _run_to_completion(
    job: DailyMeansJob | CurrentConditionsJob | NextReadingFeaturesJob,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    job.start(
        replay_as_stream(
            spark,
            table_path(data_dir, "observations"),
            schemas.OBSERVATIONS_SCHEMA,
            job.folder,
        )
    ).awaitTermination()
    return job.table.read()


def stream_daily_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the observations and return daily means per location, without gap filling."""
    return _run_to_completion(
        DailyMeansJob(spark, resolve_output_dir(spark, out_dir, "stream-days")),
        spark,
        data_dir,
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the observations and return each location's current conditions. Late rows never overwrite newer ones."""
    return _run_to_completion(
        CurrentConditionsJob(
            spark, resolve_output_dir(spark, out_dir, "stream-latest")
        ),
        spark,
        data_dir,
    )


def stream_window_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the observations and return the features for each location's next reading."""
    job = NextReadingFeaturesJob(
        spark, resolve_output_dir(spark, out_dir, "stream-features")
    )
    return _run_to_completion(job, spark, data_dir).drop("tail")
