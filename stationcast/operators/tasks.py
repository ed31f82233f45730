"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stationcast.functions.columns import quote_identifier
from stationcast.sources import files

Columns = Mapping[str, Any]

# Typical size of a Parquet row group, the smallest unit a scan can assign to one task.
SPLIT_BYTES = 128 << 20


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix; nulls become NaN."""
    # Allocate and free one large block so that glibc stops returning each NumPy temporary to the OS.
    np.empty(30 << 20, dtype=np.uint8)
    return (
        pc.list_flatten(list_array, recursive=True)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert an N-dimensional NumPy array to an Arrow column of nested lists."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, to_list_array(values.reshape(-1, *values.shape[2:]))
    )


def to_ragged_list_array(
    parent_indices: np.ndarray, values: Any, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def _build_keyed_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    key_fields = [StructField(name, df.schema[name].dataType) for name in keys]
    return StructType(key_fields + StructType.fromDDL(schema).fields)


def map_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Map each batch to records of ``keys`` and ``schema``. Records may be large, so they are emitted one at a time."""
    output_schema = _build_keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([record], arrow_schema)
            for batch in batches
            for record in func(batch)
        )

    return df.mapInArrow(process_partition, output_schema)


def _make_result_builder(
    df: DataFrame, keys: Sequence[str], schema: str
) -> tuple[StructType, Callable]:
    output_schema = _build_keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def build_table(key: tuple[pa.Scalar, ...], columns: Columns) -> pa.Table:
        num_rows = len(next(iter(columns.values()), ()))
        arrays = {
            name: pa.repeat(value, num_rows) for name, value in zip(keys, key)
        } | dict(columns)
        return pa.table(
            {
                field.name: arrays.get(field.name, pa.nulls(num_rows, field.type))
                for field in arrow_schema
            },
            arrow_schema,
        )

    return output_schema, build_table


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, whose size must be bounded. Key columns are added; omitted columns are null."""
    output_schema, build_table = _make_result_builder(df, keys, schema)
    return df.groupBy(*map(quote_identifier, keys)).applyInArrow(
        lambda key, group: build_table(key, func(group)), output_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    all_left: bool = False,
) -> DataFrame:
    """Like ``map_groups``, but cogroup on the keys in both DataFrames, or on every key in ``left`` if ``all_left`` is set."""
    output_schema, build_table = _make_result_builder(left, keys, schema)

    def process_cogroup(
        key: tuple[pa.Scalar, ...], left_group: pa.Table, right_group: pa.Table
    ) -> pa.Table:
        return build_table(
            key,
            (
                func(left_group, right_group)
                if left_group.num_rows and (right_group.num_rows or all_left)
                else {}
            ),
        )

    # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides derive from the same DataFrame.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*map(quote_identifier, keys))
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        process_cogroup, output_schema
    )


def repartition_small_scan(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a table stored in a few small files so that expensive per-row work runs in parallel."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(paths) < parallelism
        and sum(files.size(spark, unquote(path)) for path in paths)
        < parallelism * SPLIT_BYTES
    )
    return df.repartition(parallelism, quote_identifier(row_id)) if is_small else df
