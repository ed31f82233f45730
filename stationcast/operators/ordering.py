"""Deduplication, ranking and sampling that never move a whole group or table into a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from stationcast.functions.columns import (
    aggregate,
    quote_identifier,
    quote_identifiers,
    with_sql_columns,
)
from stationcast.session import get_shuffle_parallelism
from stationcast.sources.files import materialize

# Number of rows sampled per range partition to estimate the partition bounds.
SAMPLES_PER_RANGE = 200


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    extra_aggs: Mapping[str, str] | None = None,
    pick: str = "min_by",
) -> DataFrame:
    """Return each key's row with the lowest ``order_by`` (a SQL expression), plus any extra aggregates for the key.

    Partial aggregation reduces the rows before the shuffle, so skewed keys are safe.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped_df = aggregate(
        df,
        keys,
        {
            "_first": f"{pick}(struct({quote_identifiers(value_cols)}), {order_by})",
            **(extra_aggs or {}),
        },
    )
    output_cols = [
        quote_identifier(name) if name in keys else f"_first.{quote_identifier(name)}"
        for name in df.columns
    ]
    return grouped_df.select(*output_cols, *(extra_aggs or ()))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order_by`` (a SQL expression), numbered from 1 in ``rank_col``.

    Spark also applies the window group limit before the shuffle, so a hot key sends at most ``n`` rows per task.
    """
    ranked_df = with_sql_columns(
        df,
        {
            rank_col: f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {order_by})"
        },
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, sorted by ``order_col``, and the ``group_size``.

    Intended for a small, fixed number of groups of any size. The sort is distributed over range partitions,
    and a broadcast table with one row per partition and group supplies the number of preceding rows.
    """
    sort_keys = [*map(quote_identifier, group_cols), quote_identifier(order_col)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range bounds are sampled, so materialize the result to give both sides of the join the same partitioning.
    id_exprs = {
        "_run": "spark_partition_id()",
        "_counter": "monotonically_increasing_id()",
    }
    sorted_df = materialize(
        with_sql_columns(
            sorted_df,
            {"_group": f"struct({quote_identifiers(group_cols) or 0})", **id_exprs},
        )
    )
    joined_df = sorted_df.join(
        broadcast(compute_run_offsets(sorted_df, "_group")), ["_group", "_run"]
    )
    return with_sql_columns(joined_df, {"position": "_counter + _offset"}).drop(
        "_group", "_offset", *id_exprs
    )


def compute_run_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the offsets that turn ``_counter``, consecutive within a ``_run``, into a zero-based index per group."""
    runs_df = aggregate(
        df, [group_col, "_run"], {"_rows": "count(*)", "_start": "min(_counter)"}
    )
    return runs_df.selectExpr(
        group_col,
        "_run",
        f"sum(_rows) OVER (PARTITION BY {group_col} ORDER BY _run) - _rows - _start AS _offset",
        f"sum(_rows) OVER (PARTITION BY {group_col}) AS group_size",
    )


def uniform_hash_sql(seed: int, *columns: str) -> str:
    """Return SQL for a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    return f"shiftrightunsigned(xxhash64({seed}, {quote_identifiers(columns)}), 11) / {2**53}D"


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a sampling fraction that yields ``sample_size`` rows with a margin of ten standard deviations."""
    return min(
        1.0, (sample_size + 10 * math.sqrt(sample_size) + 100) / max(total_rows, 1)
    )


def deterministic_sample(
    df: DataFrame, row_key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows, or all if fewer, independently of input order and partitioning."""
    row_hash = expr(uniform_hash_sql(seed, *row_key))
    return (
        df.filter(row_hash < oversampling_fraction(sample_size, df.count()))
        .orderBy(row_hash, *map(quote_identifier, row_key))
        .limit(sample_size)
    )


def partition_by_ranges(
    df: DataFrame, columns: Sequence[str], row_id: str, estimated_rows: int
) -> DataFrame:
    """Range-partition the rows by ``columns`` in ascending order, adding the partition index as ``_range``.

    ``repartitionByRange`` evaluates full rows twice, once to sample its bounds. Here sampling reads only the
    partitioning columns and ``row_id``.
    """
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    sort_key = struct(*map(quote_identifier, columns))
    sample_df = df.filter(
        expr(uniform_hash_sql(0, row_id))
        < SAMPLES_PER_RANGE * num_partitions / max(estimated_rows, 1)
    )
    sample_df = sample_df.select(sort_array(collect_list(sort_key)).alias("marks"))
    bounds_sql = f"transform(sequence(1L, {num_partitions}), number -> get(marks, int(number * size(marks) DIV {num_partitions})))"
    bounds = materialize(
        sample_df.selectExpr(f"array_compact({bounds_sql}) AS bounds")
    ).scalar()
    range_index = col("_range")
    indexed_df = df.withColumn("_range", lit(0))
    for step in reversed(
        [1 << bit for bit in range((num_partitions - 1).bit_length())]
    ):
        at_or_above_bound = get(bounds, range_index + step - 1) <= sort_key
        indexed_df = indexed_df.withColumn(
            "_range", range_index + when(at_or_above_bound, step).otherwise(0)
        )
    return indexed_df.repartitionById(num_partitions, "_range")


def count_rows_by_group(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each non-null value of a column."""
    return aggregate(
        df.filter(f"{quote_identifier(column)} IS NOT NULL"),
        [column],
        {"row_count": "count(*)"},
    )


def get_largest_group(counts_df: DataFrame):
    """Return the most frequent value in a ``count_rows_by_group`` result (smallest on ties), or None if it is empty."""
    top_row = (
        counts_df.toDF("value", "row_count").orderBy(desc("row_count"), "value").first()
    )
    return top_row["value"] if top_row else None


def get_most_frequent_value(df: DataFrame, column: str):
    """Return the column's most frequent non-null value (smallest on ties), or None if there is none."""
    return get_largest_group(count_rows_by_group(df, column))
