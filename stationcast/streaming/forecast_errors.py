"""Streaming job that tracks external forecast errors as forecasts and revisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast import schemas
from stationcast.functions.columns import aggregate, quote_identifier
from stationcast.operators.scoring import get_latest_forecasts, compute_daily_actuals
from stationcast.settings import Panel
from stationcast.sources.files import materialize, resolve_output_dir, release
from stationcast.sources.keyed import KeyedTable
from stationcast.sources.tables import read_table, table_path
from stationcast.streaming.runner import start_foreach_batch, replay_as_stream

SUMMARY_AGGREGATES = {
    "location_count": "count(error)",
    "mae": "avg(abs(error))",
    "rmse": "sqrt(avg(error * error))",
}


class ForecastErrorsJob:
    """Maintains the error of each latest forecast in ``errors``, and error metrics per model and day in ``table``."""

    def __init__(self, spark: SparkSession, folder: str, panel: Panel = Panel()):
        self.folder, self.panel = folder, panel
        self.errors = KeyedTable(
            spark, f"{folder}/errors", [panel.key, "model", "day"], "day"
        )
        self.table = KeyedTable(
            spark, f"{folder}/daily_errors", ["model", "day"], "year(day)"
        )

    def start(
        self,
        forecasts_df: DataFrame,
        observations_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        key = self.panel.key
        # Sort by day so that filters on it can skip the files of other days.
        actuals_df = materialize(
            compute_daily_actuals(observations_df, self.panel).orderBy(
                "day", quote_identifier(key)
            )
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            updates_df = materialize(batch_df)
            affected_days = self.errors.partitions_of(updates_df)
            joined_df = updates_df.join(
                actuals_df.filter(actuals_df["day"].isin(affected_days)),
                [key, "day"],
                "left",
            )
            self.errors.upsert(
                joined_df.selectExpr(
                    quote_identifier(key), "model", "day", "actual - predicted AS error"
                )
            )
            # Recompute the affected days in full: subtracting superseded values would accumulate floating-point error.
            self.table.upsert(
                aggregate(
                    self.errors.read(affected_days), self.table.keys, SUMMARY_AGGREGATES
                )
            )
            release(updates_df)

        return start_foreach_batch(
            get_latest_forecasts(forecasts_df, self.panel),
            self.folder,
            process_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("location_count > 0")
            .withColumnRenamed("day", "target_day")
        )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the external forecasts and return error metrics per model and day, aggregated across locations."""
    job = ForecastErrorsJob(spark, resolve_output_dir(spark, out_dir, "stream-errors"))
    forecasts_df = replay_as_stream(
        spark,
        table_path(data_dir, "outside_forecasts"),
        schemas.EXTERNAL_FORECASTS_SCHEMA,
        job.folder,
    )
    job.start(
        forecasts_df, read_table(spark, data_dir, "observations")
    ).awaitTermination()
    return job.read()
