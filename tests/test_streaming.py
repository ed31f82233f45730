"""Test that streams recover from a failure between writing a micro-batch and committing it to the checkpoint."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationcast import schemas
from stationcast.session import ROCKSDB_STATE_STORE_PROVIDER
from stationcast.streaming import (
    final_tables_sql,
    forecast_errors,
    observations,
    readings,
)
from stationcast.streaming.runner import read_file_stream, replay_as_stream
from tests.support import (
    assert_same_rows,
    with_spark_conf,
    to_pandas,
    land_files,
    sql,
    fail_at_write,
)

STREAMS = {
    "/readings": (readings.stream_ingest_readings, final_tables_sql.INGESTED_READINGS),
    "/alerts": (readings.stream_outlier_alerts, final_tables_sql.ALERTS),
    "/day_means": (observations.stream_daily_means, final_tables_sql.DAILY_MEANS),
    "/current_conditions": (
        observations.stream_latest_readings,
        final_tables_sql.CURRENT_CONDITIONS,
    ),
    "/next_features": (
        observations.stream_window_features,
        final_tables_sql.NEXT_READING_FEATURES,
    ),
    "/errors": (forecast_errors.stream_forecast_errors, final_tables_sql.DAILY_ERRORS),
}
STREAMED_TABLES = {
    "/readings": "new_readings",
    "/alerts": "new_readings",
    "/errors": "outside_forecasts",
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, awkward, out_dir, table
):
    job, query = STREAMS[table]
    with fail_at_write(table, write=3, after=True):
        job(spark, awkward, out_dir)
    assert_same_rows(to_pandas(job(spark, awkward, out_dir)), sql(awkward, query))


def test_restart_picks_up_new_files(spark, awkward, tmp_path, out_dir):
    rows = pq.read_table(f"{awkward}/observations.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with with_spark_conf(
        spark,
        {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER},
    ):
        for idx, batch in enumerate([rows[:100], rows[100:]]):
            pq.write_table(batch, landing_dir / f"{idx}.parquet")
            job = observations.DailyMeansJob(spark, out_dir)
            job.start(
                read_file_stream(
                    spark,
                    str(landing_dir),
                    schemas.OBSERVATIONS_SCHEMA,
                    files_per_batch=10,
                )
            ).awaitTermination()
    assert_same_rows(
        to_pandas(job.table.read()), sql(awkward, final_tables_sql.DAILY_MEANS)
    )


@pytest.mark.parametrize("table", STREAMS)
def test_rerun_ingests_files_added_since_last_run(
    spark, awkward, tmp_path, out_dir, table
):
    (job, query), source_table = STREAMS[table], STREAMED_TABLES.get(
        table, "observations"
    )
    shutil.copytree(
        awkward,
        tmp_path / "in",
        ignore=shutil.ignore_patterns(f"{source_table}.parquet"),
    )
    for file_count in (1, 2, 4):
        land_files(awkward, tmp_path / "in", source_table, file_count, of=4)
        assert_same_rows(
            to_pandas(job(spark, f"{tmp_path}/in", out_dir)),
            sql(f"{tmp_path}/in", query),
        )
        assert Path(out_dir, "checkpoint", "commits", "2").exists()


def test_rejects_file_modified_after_streaming(spark, awkward, tmp_path, out_dir):
    rows = pq.read_table(f"{awkward}/observations.parquet")
    path = f"{tmp_path}/observations.parquet"
    pq.write_table(rows[:10], path)
    replay_as_stream(spark, path, schemas.OBSERVATIONS_SCHEMA, out_dir)
    pq.write_table(rows, path)
    with pytest.raises(ValueError, match="was changed"):
        replay_as_stream(spark, path, schemas.OBSERVATIONS_SCHEMA, out_dir)
