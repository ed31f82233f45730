"""Versioned result tables that remain readable if a job is interrupted.

Each write goes to a new numbered Parquet directory and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so partial writes are never read and a job can read the
table it is updating. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stationcast.session import (
    run_concurrently,
    get_shuffle_parallelism,
    temporary_conf,
)
from stationcast.sources import files

SNAPSHOT_KIND = "whole"
# A version is a full snapshot, a single delta, or a compaction of all deltas since an earlier version.
VERSION_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>whole|change(-(?P<label>[\w.-]+))?|since-(?P<since>\d{8}))",
    re.ASCII,
)

# Above this many active versions, the most recent ones are compacted to keep reads cheap.
COMPACTION_THRESHOLD = 32
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Write options for megabyte-sized rows. Readers decode an entire row group, so keep row groups small.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


class VersionLog:
    """A log of numbered version directories under ``path``, one per write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._schema: StructType | None = None

    def labels(self) -> list[str]:
        """Return the labels of committed deltas, oldest first."""
        return [
            version["label"]
            for version in self._versions()
            if version["label"] and self._is_complete(version)
        ]

    def has(self, label: str) -> bool:
        return self._labelled(label) is not None

    def _labelled(self, label: str) -> str | None:
        matches = (
            version
            for version in self._versions()
            if version["label"] == label and self._is_complete(version)
        )
        return next((f"{self.path}/{version[0]}" for version in matches), None)

    @staticmethod
    def _change(label: str | None) -> str:
        return "change" if label is None else f"change-{label}"

    def _versions(self) -> list[re.Match]:
        return [
            version
            for name in files.list_directory(self.spark, self.path)
            if (version := VERSION_PATTERN.fullmatch(name))
        ]

    def _is_complete(self, version: re.Match) -> bool:
        return files.exists(self.spark, f"{self.path}/{version[0]}/_SUCCESS")

    def _write(self, writer: DataFrameWriter, kind: str) -> str:
        latest_version = max(
            (int(version["number"]) for version in self._versions()), default=0
        )
        name = f"{latest_version + 1:08d}-{kind}"
        if not VERSION_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, dots, dashes and underscores: {kind!r}"
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            f"{self.path}/{name}"
        )
        return f"{self.path}/{name}"

    def _read(self, *paths: str) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        # Cap listing parallelism; otherwise Spark launches one task per directory.
        with temporary_conf(
            self.spark, LISTING_PARALLELISM_CONF, get_shuffle_parallelism(self.spark)
        ):
            return self.spark.read.schema(self._schema).parquet(*paths)


class VersionedTable(VersionLog):
    """A table at ``path`` consisting of its latest snapshot and all rows appended since."""

    def folders(self) -> list[str]:
        """Return the active version directories, oldest first. All others can be deleted."""
        active_dirs, superseded_from = [], None
        for version in reversed(self._versions()):
            if (
                superseded_from is None or version["number"] < superseded_from
            ) and self._is_complete(version):
                active_dirs.append(f"{self.path}/{version[0]}")
                superseded_from = (
                    "" if version["kind"] == SNAPSHOT_KIND else version["since"]
                )
        return active_dirs[::-1]

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self) -> DataFrame:
        version_dirs = self.folders()
        if not version_dirs:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return self._read(*version_dirs)

    def replace(
        self,
        df: DataFrame,
        options: Mapping[str, object] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        self._schema = df.schema
        version_dir = self._write(
            df.write.format("parquet")
            .options(**options or {})
            .partitionBy(*partition_by),
            SNAPSHOT_KIND,
        )
        stored_df = self._read(version_dir)
        # An empty partitioned write produces no file to infer the schema from.
        return (
            self.replace(df.limit(0))
            if partition_by and not stored_df.inputFiles()
            else stored_df
        )

    def add(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return the appended rows read back from storage.

        ``label`` is an idempotency key: reusing it skips the write and returns the rows previously appended under it.
        """
        if label is not None and (existing_df := self.added(label)) is not None:
            return existing_df
        self._schema = df.schema
        version_dir = self._write(df.write.format("parquet"), self._change(label))
        if len(version_dirs := self.folders()) > COMPACTION_THRESHOLD:
            self._combine_latest(version_dirs)
        return self._read(version_dir)

    def added(self, label: str) -> DataFrame | None:
        """Return the rows appended under ``label``, or None if no such write has been committed."""
        version_dir = self._labelled(label)
        return None if version_dir is None else self._read(version_dir)

    def export_csv(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a snapshot as CSV with a header for external consumers, and return its directory."""
        options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return self._write(
            df.write.format("csv").options(**options).partitionBy(*partition_by),
            SNAPSHOT_KIND,
        )

    def _combine_latest(self, version_dirs: list[str]) -> None:
        """Compact the most recent versions.

        To keep small appends cheap, a large older version is rewritten only once the newer ones add up to its size.
        """
        sizes = [files.size(self.spark, version_dir) for version_dir in version_dirs]
        start_index = len(version_dirs) // 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        oldest_version = VERSION_PATTERN.fullmatch(
            version_dirs[start_index].rpartition("/")[2]
        )
        writer = self._read(*version_dirs[start_index:]).write.format("parquet")
        self._write(
            writer,
            (
                f"since-{oldest_version['since'] or oldest_version['number']}"
                if start_index
                else SNAPSHOT_KIND
            ),
        )


def save(
    df: DataFrame, base_dir: str, name: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Save ``df`` as the table ``<base_dir>/<name>`` and return the rows read back from storage."""
    return VersionedTable(df.sparkSession, f"{base_dir}/{name}").replace(df, options)


def save_all(base_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Save independent tables concurrently and return them read back from storage, in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *(lambda name=name: save(tables[name], base_dir, name) for name in tables),
    )


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load the table that ``save`` wrote to ``<base_dir>/<name>``."""
    return VersionedTable(spark, f"{base_dir}/{name}").read()
