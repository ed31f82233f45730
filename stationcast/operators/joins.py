"""Join helpers for lookup tables that may be too large to broadcast and join keys that may be skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from stationcast.functions.columns import (
    get_columns_of_type,
    get_existing_columns,
    quote_identifier,
    quote_identifiers,
)
from stationcast.session import get_broadcast_threshold, get_shuffle_parallelism

# Keys with fewer rows than this are never worth salting.
HOT_KEY_ROWS = 20_000


def _value_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _value_size_sql(f"{value}.{quote_identifier(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        return f"16L + coalesce(array_size({value}), 0) * ({_value_size_sql(f'get({value}, 0)', kind.elementType)})"
    return "8L"


def row_size_sql(table: DataFrame) -> str:
    """Return SQL that estimates a row's uncompressed size in bytes, assuming array elements are of equal size."""
    return " + ".join(
        _value_size_sql(quote_identifier(field.name), field.dataType)
        for field in table.schema
    )


def measure_table_bytes(table: DataFrame) -> int:
    return table.selectExpr(f"coalesce(sum({row_size_sql(table)}), 0)").first()[0]


def fits_broadcast(table: DataFrame, size: int | None = None) -> bool:
    return (
        measure_table_bytes(table) if size is None else size
    ) <= get_broadcast_threshold(table.sparkSession)


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Hint one side of an unskewed join: broadcast if its given or measured size allows, otherwise sort-merge."""
    return table.hint("broadcast" if fits_broadcast(table, size) else "merge")


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to the batch's range of a column that increases over time, so the scan can skip the rest."""
    value = col(quote_identifier(column))
    return stored.filter(
        value.between(*batch.select(F.min(value), F.max(value)).first())
    )


def lookup_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    facts_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``facts``, which should have few rows per key and be cheap to scan.

    Broadcasts ``facts`` if it fits the session's broadcast threshold; otherwise uses a sort-merge join
    with hot keys salted by row id. Pass ``facts_bytes`` to skip measuring its size.
    ``keys_from`` is an optional table with the same keys as ``rows`` that is cheaper to count.
    """
    if fits_broadcast(facts, facts_bytes):
        joined = rows.join(broadcast(facts), list(keys), how)
    else:
        salt_columns = quote_identifiers(
            [
                name
                for name in get_columns_of_type(rows, IntegralType)
                if name not in keys
            ]
            or rows.columns
        )
        counts = (
            None
            if keys_from is None
            else keys_from.groupBy(*map(quote_identifier, keys)).count()
        )
        joined = salted_join(
            rows,
            facts,
            keys,
            how,
            spread_by=salt_columns,
            counts=counts,
            may_broadcast=False,
        )
    return joined.select(
        *map(
            quote_identifier,
            rows.columns + [name for name in facts.columns if name not in keys],
        )
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    counts: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in ``rows`` and replicating their ``facts`` per salt.

    ``spread_by`` is SQL for values that distinguish rows within a key, keeping the salt deterministic across task retries.
    ``counts`` optionally provides a precomputed row ``count`` grouped by some or all of the join keys.
    """
    count_keys = keys if counts is None else get_existing_columns(counts, keys)
    key_hash = expr(f"xxhash64({quote_identifiers(count_keys)})")
    salt_buckets = _hot_key_pieces(
        rows.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    if salt_buckets:
        values_sql = ", ".join(
            f"({hash_value}L, {n_buckets}L)"
            for hash_value, n_buckets in salt_buckets.items()
        )
        buckets_df = broadcast(
            rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_hash, _pieces)")
        )

        def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            with_buckets = df.withColumn("_hash", key_hash).join(
                buckets_df, "_hash", "left"
            )
            return with_buckets.withColumn("_salt", expr(salt_sql)).drop(
                "_hash", "_pieces"
            )

        rows = with_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_pieces, 1))")
        facts = with_salt(facts, "explode(sequence(0L, coalesce(_pieces, 1) - 1))")
        keys = [*keys, "_salt"]
    return rows.join(
        facts if may_broadcast else facts.hint("merge"), list(keys), how
    ).drop("_salt")


def _hot_key_pieces(counts: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets for each hot key's hash, given rows of key hash and ``count``."""
    n_tasks = get_shuffle_parallelism(counts.sparkSession)
    # Only the `n_tasks` largest keys can exceed the average row count per task, so the rest need no salting.
    hot_key_counts = dict(
        counts.filter(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .limit(n_tasks)
        .collect()
    )
    rows_per_bucket = max(HOT_KEY_ROWS, sum(hot_key_counts.values()) / (4 * n_tasks))
    return {
        hash_value: math.ceil(count / rows_per_bucket)
        for hash_value, count in hot_key_counts.items()
    }
