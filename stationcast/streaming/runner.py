"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions.columns import non_finite_as_null
from stationcast.sources import files
from stationcast.sources.provenance import Deliveries
from stationcast.sources.store import VersionedTable

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream with an explicit schema."""
    files.require_path(spark, path, "landing folder")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return non_finite_as_null(reader.parquet(path))


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    job_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as several micro-batches, e.g. for a backfill. Each run ingests files added since the last.

    Micro-batches consist of whole files, so new rows are always split into staging files under ``job_dir``,
    regardless of the source file count. Use ``read_file_stream`` to stream a directory without copying it.
    """
    deliveries = Deliveries(spark, path, f"{job_dir}/delivered_files", schema)
    staging_dirs = []
    # The stream needs a source directory even if the table has no files.
    for delivery_id, paths in (
        deliveries.take_in(may_change=False) or {"none": []}
    ).items():
        staging_table = VersionedTable(spark, f"{job_dir}/deliveries/{delivery_id}")
        if not staging_table.exists():
            delivery_df = deliveries.read(paths)
            staging_table.replace(
                delivery_df,
                {"maxRecordsPerFile": math.ceil(delivery_df.count() / num_batches)},
            )
        staging_dirs += staging_table.folders()
    file_count = len(staging_table.read().inputFiles())
    committed_dirs = ",".join(
        staging_dir.removeprefix(f"{job_dir}/deliveries/")
        for staging_dir in staging_dirs
    )
    return read_file_stream(
        spark,
        f"{job_dir}/deliveries/{{{committed_dirs}}}",
        schema,
        max(1, file_count // num_batches),
    )


def start_foreach_batch(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query stops after processing all available data, unless ``trigger_interval`` (such as '1 minute') is set.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
