"""Test helpers for converting results to pandas and comparing them."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.settings import ForecastSettings, apply_overrides
from stationcast.sources.store import VersionLog

# Small models for testing the surrounding pipeline; tests of the models themselves use the default sizes.
SMALL_MODEL_OVERRIDES = {
    "random_forest": {"trees": 20},
    "extra_trees": {"trees": 20},
    "depthwise_boosting": {"rounds": 20, "learning_rate": 0.3},
    "leafwise_boosting": {"rounds": 20, "learning_rate": 0.3},
}
SMALL_FORECAST_SETTINGS = apply_overrides(ForecastSettings(), SMALL_MODEL_OVERRIDES)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, first asserting that no float column contains NaN, which pandas can't distinguish from null."""
    table = df.toArrow()
    for name, column in zip(table.column_names, table.columns):
        assert not (
            pa.types.is_floating(column.type) and pc.any(pc.is_nan(column)).as_py()
        ), f"NaN in {name}"
    return table.to_pandas()


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def sql(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query over the Parquet tables in a directory, treating NaN as null."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                columns = (
                    (
                        f"if(isnan({field.name}), NULL, {field.name}) AS {field.name}"
                        if pa.types.is_floating(field.type)
                        else field.name
                    )
                    for field in pq.ParquetDataset(path).schema
                )
                source_path = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT {', '.join(columns)} FROM '{source_path}'"
                )
        return pa.table(connection.sql(query)).to_pandas()


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that two DataFrames have the same columns in the same order and the same rows in any order."""
    assert list(actual) == list(expected)
    assert len(actual) == len(expected)
    exact_columns = [name for name in actual if actual[name].dtype.kind != "f"]
    sort_columns = exact_columns + [
        name for name in actual if name not in exact_columns
    ]
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual[exact_columns],
        expected[exact_columns],
        check_dtype=False,
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


@contextmanager
def with_spark_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def land_files(
    source_dir: str, target_dir: Path, table: str, num_files: int, of: int
) -> None:
    """Split a table into ``of`` part files and write the first ``num_files``, leaving existing files untouched."""
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")
    table_dir = target_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index in range(len(list(table_dir.iterdir())), num_files):
        pq.write_table(
            source_table.take(list(range(file_index, len(source_table), of))),
            table_dir / f"part {file_index}.parquet",
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def fail_at_write(table_suffix: str, write: int, after: bool = False):
    """Inject a failure just before or after the nth write to the table with this path suffix, and assert the block raises it."""
    original_write = VersionLog._write
    write_counter = count(1)

    def failing_write(self: VersionLog, *args):
        if not self.path.endswith(table_suffix) or next(write_counter) != write:
            return original_write(self, *args)
        if after:
            original_write(self, *args)
        raise RuntimeError("stopped for the test")

    with patch.object(VersionLog, "_write", failing_write), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
