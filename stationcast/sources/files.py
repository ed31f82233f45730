"""Hadoop file system utilities and shared scratch storage for intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stationcast.session import is_local

# Storage path of each DataFrame written by ``materialize`` in this run.
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Materialized DataFrames that the innermost active ``scratch_scope`` will release on exit.
_scoped_tables: ContextVar[set[DataFrame]] = ContextVar("scoped")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches nothing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"No {description} at {path}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def save_with_suffix(
    spark: SparkSession, writer: DataFrameWriter, output_dir: str, suffix: str
) -> None:
    """Write a new directory whose part files end in ``suffix``, creating ``_SUCCESS`` only after all are renamed."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
        output_dir, mode="errorifexists"
    )
    for name in list_directory(spark, output_dir):
        fs, source_path = _resolve_hadoop_path(spark, f"{output_dir}/{name}")
        _, target_path = _resolve_hadoop_path(
            spark, f"{output_dir}/{name.rpartition('.')[0]}{suffix}"
        )
        if name.startswith("part-") and not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source_path} to {target_path}")
    fs, success_marker = _resolve_hadoop_path(spark, f"{output_dir}/_SUCCESS")
    fs.create(success_marker).close()


def whole_file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that streams each file through its own task, for non-splittable formats."""
    # Input splits depend on the config of the session that created the scan. Clone it to leave the caller's unchanged.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for conf_key in ("maxPartitionBytes", "openCostInBytes"):
        cloned_session.conf.set(f"spark.sql.files.{conf_key}", 1 << 42)
    return cloned_session.read


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, use a temporary directory on the session's default file system
    that is deleted when the run ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        fs, tmp_path = _resolve_hadoop_path(
            spark, sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        )
        if fs.getScheme() == "file" and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = _get_scratch_root(spark, fs.makeQualified(tmp_path).toString())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/{unique_name(job_name)}"


@cache
def _get_scratch_root(spark: SparkSession, base_dir: str) -> str:
    """Return this run's scratch directory, which is created on first use and deleted on exit."""
    root = f"{base_dir}/{unique_name('scratch')}"
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning in downstream scans, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{_get_scratch_root(spark, get_shared_dir(spark))}/{unique_name('rows')}"
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    _scoped_tables.get(set()).add(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``, which must not be read again. Others are ignored."""
    for df in dfs:
        if path := _materialized.pop(df, None):
            fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release every DataFrame this thread materialized inside the block, even if it raised an exception.

    Yields a function that retains a DataFrame by transferring it to the enclosing scope, if there is one.
    """
    parent_scope = _scoped_tables.get(set())
    current_scope = set()

    def retain(df: DataFrame) -> DataFrame:
        current_scope.remove(df)
        parent_scope.add(df)
        return df

    token = _scoped_tables.set(current_scope)
    try:
        yield retain
    finally:
        _scoped_tables.reset(token)
        release(*current_scope)


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from one or more rows, using Arrow so Spark can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([*map(list, zip(*rows))], struct_type.names), struct_type
    )


def collect_as_literal_df(rows: DataFrame) -> DataFrame:
    """Collect a result to the driver and return it as a literal DataFrame. Its size must not grow with the input."""
    return rows.sparkSession.createDataFrame(rows.toArrow())
