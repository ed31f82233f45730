"""Streaming jobs over the raw feed: ingestion and outlier alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast import schemas
from stationcast.functions.columns import get_existing_columns, quote_identifier
from stationcast.operators import fences
from stationcast.operators.cleaning import split_valid_and_rejected
from stationcast.operators.joins import filter_to_batch_range
from stationcast.operators.ordering import first_per_key
from stationcast.session import run_concurrently
from stationcast.settings import PreparationSettings
from stationcast.sources.files import resolve_output_dir
from stationcast.sources.keyed import KeyedTable
from stationcast.sources.store import VersionedTable
from stationcast.sources.tables import read_table, table_path
from stationcast.streaming.runner import start_foreach_batch, replay_as_stream

DEFAULTS = PreparationSettings()
# Quarantined rows may have no date, so partition them by ranges of row IDs, which increase over time.
IDS_PER_PARTITION = 10**8


class IngestionJob:
    """Upserts readings into ``table``, deduplicating by location and time and keeping the lowest row number.

    The upsert deduplicates across batches, so the stream is stateless. Each batch rewrites only the days it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: PreparationSettings = DEFAULTS
    ):
        self.folder = folder
        self.settings = settings
        panel = settings.panel
        day_expr = f"date({quote_identifier(panel.time)})"
        id_range_expr = f"{quote_identifier(panel.row_id)} DIV {IDS_PER_PARTITION}"
        self.table = KeyedTable(
            spark,
            f"{folder}/readings",
            [panel.key, panel.time],
            day_expr,
            lowest=panel.row_id,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            [panel.row_id],
            f"pmod({id_range_expr}, 1024)",
        )

    def start(
        self, readings_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            readings_df, self.folder, self._store, trigger_interval
        )

    def _store(self, batch_df: DataFrame, _: int) -> None:
        valid_df, rejected_df = split_valid_and_rejected(batch_df, self.settings)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.upsert(
                first_per_key(valid_df, self.table.keys, self.table.lowest)
            ),
            lambda: self.quarantine.upsert(rejected_df.distinct()),
        )


class OutlierAlertsJob:
    """Appends an alert to ``table`` for each value outside the saved IQR ``fences``, deduplicating redelivered rows."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: PreparationSettings = DEFAULTS
    ):
        self.folder, self.settings = folder, settings
        self.fences = VersionedTable(spark, f"{folder}/fences")
        self.table = VersionedTable(spark, f"{folder}/alerts")

    def fit(self, history_df: DataFrame) -> None:
        columns = get_existing_columns(history_df, self.settings.outlier_columns)
        self.fences.replace(
            fences.fit_fences(
                history_df, columns, self.settings.fence_multiplier
            ).coalesce(1)
        )

    def start(
        self, readings_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        alerts_df = fences.list_outliers(
            readings_df, self.settings.panel, self.fences.read()
        )
        return start_foreach_batch(
            alerts_df, self.folder, self._append_new, trigger_interval
        )

    def _append_new(self, batch_df: DataFrame, _: int) -> None:
        row_id = self.settings.panel.row_id
        alerts_df = batch_df.distinct()
        if self.table.exists():
            alerts_df = alerts_df.join(
                filter_to_batch_range(self.table.read(), batch_df, row_id),
                row_id,
                "anti",
            )
        self.table.add(alerts_df)


def _replay_new_readings(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, "new_readings"), schemas.READINGS_SCHEMA, folder
    )


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``new_readings`` and return the table of timestamped, validated and deduplicated readings."""
    job = IngestionJob(spark, resolve_output_dir(spark, out_dir, "stream-ingest"))
    job.start(_replay_new_readings(spark, data_dir, job.folder)).awaitTermination()
    return job.table.read()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``new_readings`` and return all alerts for values outside the IQR fences fitted on ``readings``."""
    job = OutlierAlertsJob(spark, resolve_output_dir(spark, out_dir, "stream-alerts"))
    if not job.fences.exists():
        job.fit(read_table(spark, data_dir, "readings"))
    job.start(_replay_new_readings(spark, data_dir, job.folder)).awaitTermination()
    return job.table.read()
