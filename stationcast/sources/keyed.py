"""Tables that support upserts by rewriting only the affected partitions, usually days."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import quote_identifier, with_sql_columns
from stationcast.operators.joins import broadcast_if_small, fits_broadcast
from stationcast.operators.ordering import first_per_key
from stationcast.session import get_shuffle_parallelism
from stationcast.sources import files
from stationcast.sources.store import VersionLog

PARTITION_COLUMN = "partition"
# An upsert can add a file to each affected partition, so files averaging at most this many rows are compacted instead.
SMALL_FILE_ROWS = 1_000


class KeyedTable(VersionLog):
    """A table with one row per combination of non-null ``keys``.

    ``partition_expr`` is a SQL expression that derives a date or numeric partition value from the keys.
    Each partition is read from the latest committed version that contains it, so reads are plain scans.
    If ``lowest`` is set, each key retains the row with the minimum value in that column instead of the latest row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_expr: str,
        lowest: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.partition = partition_expr
        self.lowest = lowest
        self._contents: dict[str, list[str]] = {}

    def exists(self) -> bool:
        return any(map(self._is_complete, self._versions()))

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the current directories of the given partitions (default: all). Superseded ones can be deleted."""
        for version in self._versions():
            if version[0] not in self._contents and self._is_complete(version):
                names = files.list_directory(self.spark, f"{self.path}/{version[0]}")
                self._contents[version[0]] = [
                    name for name in names if name.startswith(f"{PARTITION_COLUMN}=")
                ]
        latest_versions = {
            name: version
            for version, names in sorted(self._contents.items())
            for name in names
        }
        selected_partitions = (
            latest_versions
            if partitions is None
            else {f"{PARTITION_COLUMN}={value}" for value in partitions}
        )
        return [
            f"{self.path}/{version}/{name}"
            for name, version in latest_versions.items()
            if name in selected_partitions
        ]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values for the keys in ``df``."""
        return [row[0] for row in df.selectExpr(self.partition).distinct().collect()]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        if paths := self.folders(partitions):
            return self._read(*paths)
        if not self._contents:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return self._read(
            *self.folders()[-1:] or [f"{self.path}/{min(self._contents)}"]
        ).limit(0)

    def upsert(self, updates_df: DataFrame, label: str | None = None) -> None:
        """Insert or replace rows by key. Input keys must be unique. Reusing a committed ``label`` is a no-op."""
        if label is not None and self.has(label):
            return
        if not self.exists():
            return self.overwrite(updates_df, label)
        with files.scratch_scope():
            updates_df = files.materialize(updates_df)
            affected_partitions = self.partitions_of(updates_df)
            existing_df = self.read(affected_partitions)
            if self.lowest:
                merged_df = self._grouped(
                    first_per_key(
                        existing_df.unionByName(updates_df),
                        self.keys,
                        quote_identifier(self.lowest),
                    )
                )
            elif existing_df.count() <= SMALL_FILE_ROWS * len(existing_df.inputFiles()):
                merged_df = self._grouped(
                    existing_df.join(updates_df, self.keys, "anti").unionByName(
                        updates_df
                    )
                )
            else:
                merged_df = self._with_changes(existing_df, updates_df)
            self._write_partitions(
                merged_df.select(
                    *map(quote_identifier, existing_df.columns), PARTITION_COLUMN
                ),
                label,
            )

    def overwrite(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.exists():
            # An empty partitioned write produces no file to infer the schema from.
            self._write(df.limit(0).write.format("parquet"), "whole")
        self._write_partitions(self._grouped(df), label)

    def _with_changes(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates with the unchanged rows, clustered by partition. Only key columns are scanned to find matches."""
        existing_keys_df, update_keys_df = (
            df.select(*map(quote_identifier, self.keys))
            for df in (existing_df, updates_df)
        )
        matched_keys_df = files.materialize(
            existing_keys_df.join(broadcast_if_small(update_keys_df), self.keys, "semi")
        )
        if not fits_broadcast(matched_keys_df):
            # Repartition because a shuffle join spreads each partition across all tasks, each of which would write a file to it.
            return self._grouped(
                existing_df.join(
                    matched_keys_df.hint("merge"), self.keys, "anti"
                ).unionByName(updates_df)
            )
        # Existing rows are already clustered by partition, so copy them without a shuffle.
        unchanged_df = existing_df.join(
            matched_keys_df.hint("broadcast"), self.keys, "anti"
        )
        return self._placed(unchanged_df).unionByName(self._grouped(updates_df))

    def _placed(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, {PARTITION_COLUMN: self.partition})

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Repartition by range so a small table partition lands in one file and a large one spans many tasks."""
        return self._placed(df).repartitionByRange(
            get_shuffle_parallelism(self.spark),
            PARTITION_COLUMN,
            *map(quote_identifier, self.keys),
        )

    def _write_partitions(self, partitioned_df: DataFrame, label: str | None) -> None:
        sorted_df = partitioned_df.sortWithinPartitions(
            PARTITION_COLUMN, *map(quote_identifier, self.keys)
        )
        self._write(
            sorted_df.write.format("parquet").partitionBy(PARTITION_COLUMN),
            self._change(label),
        )
