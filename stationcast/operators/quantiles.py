"""Exact, linearly interpolated quantiles in bounded memory.

Spark's ``percentile`` collects all distinct values of a group in one task. Here each pass builds a
histogram and keeps only the bucket containing a target rank, until that bucket has one distinct value.
Rounded sensor values need one pass; continuous values need two, or three for billions of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stationcast.functions.columns import (
    aggregate,
    sql_literal,
    get_existing_columns,
    quote_identifier,
    quote_identifiers,
    with_sql_columns,
)
from stationcast.operators.joins import lookup_join
from stationcast.operators.ordering import count_rows_by_group
from stationcast.settings import Panel
from stationcast.sources.files import materialize, collect_as_literal_df

BUCKETS = 1 << 14

# Groups up to this size are collected and sorted as arrays; larger groups use histogram refinement.
MAX_COLLECT_LIST_ROWS = 20_000
# Number of Arrow batches that a task pre-aggregates at a time.
PREAGGREGATION_BATCHES = 16


def _unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    only: Collection[int] | None = None,
) -> DataFrame:
    """Unpivot to one row per finite ``value``; ``slot`` is the index of its source column in ``columns``.

    If ``only`` is given, columns in other slots are pruned from the scan.
    """
    value_exprs = [
        quote_identifier(name) if only is None or slot in only else "NULL"
        for slot, name in enumerate(columns)
    ]
    array_sql = f"cast(array({', '.join(f'double({expr})' for expr in value_exprs)}) AS array<double>)"
    unpivoted_df = df.selectExpr(
        *map(quote_identifier, id_cols),
        f"posexplode({array_sql}) AS (slot, value)",
        "1 AS weight",
    )
    return unpivoted_df.filter("abs(value) < double('Infinity')")


def _unpivot_and_preaggregate(
    df: DataFrame, columns: Sequence[str], only: Collection[int] | None
) -> DataFrame:
    """Unpivot like ``_unpivot_values``, counting duplicate values into ``weight`` within each task, without a shuffle."""
    slots = [slot for slot in range(len(columns)) if only is None or slot in only]

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, PREAGGREGATION_BATCHES):
            for slot, column in zip(slots, pa.Table.from_batches(chunk).columns):
                values, counts = column.value_counts().flatten()
                slot_array = pa.repeat(pa.scalar(slot, pa.int32()), len(values))
                yield pa.record_batch(
                    {"slot": slot_array, "value": values, "weight": counts}
                )

    values_df = df.selectExpr(
        *(
            f"double({quote_identifier(columns[slot])}) AS value_{slot}"
            for slot in slots
        )
    )
    return values_df.mapInArrow(
        count_values, "slot int, value double, weight bigint"
    ).filter("abs(value) < double('Infinity')")


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    extra_values_df: DataFrame | None = None,
    preaggregate: bool = False,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles over the whole table; they are None for a column with no finite values.

    ``extra_values_df`` adds weighted values as rows of ``slot``, ``value`` and ``weight``. With ``preaggregate``,
    tasks count duplicate values before bucketing, which gives the same result and is faster for rounded values.
    """
    if not columns:
        return {}

    def get_values(slots: Collection[int] | None) -> DataFrame:
        values_df = (
            _unpivot_and_preaggregate(df, columns, slots)
            if preaggregate
            else _unpivot_values(df, columns, only=slots)
        )
        return (
            values_df
            if extra_values_df is None
            else values_df.unionByName(extra_values_df)
        )

    rank_rows = _find_values_at_ranks(get_values, [], probabilities).collect()
    counts = {row.slot: row.value_count for row in rank_rows}
    value_by_rank = {(row.slot, row.rank): row.low for row in rank_rows}

    def interpolate_quantile(slot: int, probability: float) -> float | None:
        if slot not in counts:
            return None
        position = probability * (counts[slot] - 1)
        low = value_by_rank[slot, math.floor(position)]
        high = value_by_rank[slot, math.ceil(position)]
        return low + (high - low) * (position % 1)

    return {
        name: [interpolate_quantile(slot, probability) for probability in probabilities]
        for slot, name in enumerate(columns)
    }


def compute_group_quantiles(
    df: DataFrame,
    panel: Panel,
    columns: Sequence[str],
    probabilities: Sequence[float],
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return each non-null key's ``row_count`` and ``stats``, an array of per-column ``value_count`` and ``quantiles``.

    Pass a materialized ``count_rows_by_group`` result as ``counts_df`` to avoid recounting the rows.
    """
    # The row id is read only if the lookup join has to salt a hot key.
    key = panel.key
    id_cols = [panel.key, *get_existing_columns(df, [panel.row_id])]
    keyed_df = df.select(*map(quote_identifier, [*id_cols, *columns])).filter(
        f"{quote_identifier(key)} IS NOT NULL"
    )
    counts_df = (
        materialize(count_rows_by_group(df, key)) if counts_df is None else counts_df
    )
    large_groups_df = counts_df.filter(f"row_count > {MAX_COLLECT_LIST_ROWS}")
    if large_groups_df.isEmpty():
        return _compute_small_group_quantiles(keyed_df, key, columns, probabilities)

    joined_df = lookup_join(keyed_df, large_groups_df, [key])
    large_group_rows_df = joined_df.filter("row_count IS NOT NULL")
    ranks_df = _find_values_at_ranks(
        lambda slots: _unpivot_values(large_group_rows_df, columns, id_cols, slots),
        [key],
        probabilities,
    )
    quantiles_df = aggregate(
        ranks_df,
        [key, "slot", "value_count"],
        {"at": "map_from_entries(collect_list(struct(rank, low)))"},
    )
    quantiles_df = with_sql_columns(
        quantiles_df,
        {
            "quantiles": _interpolate_quantiles_sql(
                lambda rank: f"at[{rank}]", "value_count", probabilities
            )
        },
    )
    null_quantiles_sql = f"array_repeat(double(NULL), {len(probabilities)})"
    stats_sql = ", ".join(
        f"struct(coalesce(max(value_count) FILTER (WHERE slot = {slot}), 0) AS value_count,"
        f" coalesce(max(quantiles) FILTER (WHERE slot = {slot}), {null_quantiles_sql}) AS quantiles)"
        for slot in range(len(columns))
    )
    large_group_stats_df = aggregate(
        large_groups_df.join(quantiles_df, key, "left"),
        [key, "row_count"],
        {"stats": f"array({stats_sql})"},
    )
    return _compute_small_group_quantiles(
        joined_df.filter("row_count IS NULL"), key, columns, probabilities
    ).unionByName(large_group_stats_df)


def _interpolate_quantiles_sql(
    value_at_rank: Callable[[str], str], count_sql: str, probabilities: Sequence[float]
) -> str:
    quantile_exprs = []
    for probability in probabilities:
        position = f"{sql_literal(probability)} * ({count_sql} - 1)"
        low = value_at_rank(f"floor({position})")
        high = value_at_rank(f"ceil({position})")
        quantile_exprs.append(f"{low} + ({high} - {low}) * ({position} % 1)")
    return f"array({', '.join(quantile_exprs)})"


def _compute_small_group_quantiles(
    df: DataFrame, key: str, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute quantiles for groups known to have at most ``MAX_COLLECT_LIST_ROWS`` rows."""
    sorted_arrays_sql = ", ".join(
        f"sort_array(collect_list(double({quote_identifier(name)})))"
        for name in columns
    )
    quantiles_sql = _interpolate_quantiles_sql(
        lambda rank: f"get(sorted, int({rank}))", "size(sorted)", probabilities
    )
    stats_sql = (
        f"struct(bigint(size(sorted)) AS value_count, {quantiles_sql} AS quantiles)"
    )
    grouped_df = aggregate(
        df, [key], {"row_count": "count(*)", "stats": f"array({sorted_arrays_sql})"}
    )
    return with_sql_columns(
        grouped_df, {"stats": f"transform(stats, sorted -> {stats_sql})"}
    )


def _find_values_at_ranks(
    get_values: Callable[[Collection[int] | None], DataFrame],
    group_cols: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Find the value at each target ``rank`` per group and slot, returned in ``low``.

    ``get_values`` returns the rows for the unresolved slots. Between passes, a rank's value is bounded by
    ``low`` and ``high``; ``inside`` counts the values in that range and ``below`` counts those under it.
    """
    slot_keys = [*group_cols, "slot"]
    state_cols = [
        *slot_keys,
        "origin",
        "value_count",
        "rank",
        "low",
        "high",
        "inside",
        "below",
    ]
    bucket_aggs = {"low": "min(value)", "high": "max(value)", "inside": "sum(weight)"}
    contains_rank = "below <= rank AND rank < below + inside"
    # Without groups there are at most two ranks per column and probability, so the state is safe to collect.
    checkpoint = materialize if group_cols else collect_as_literal_df

    def preceding_count_sql(partition_cols: Sequence[str]) -> str:
        return f"sum(inside) OVER (PARTITION BY {quote_identifiers(partition_cols)} ORDER BY low) - inside"

    # The first pass uses log-scale buckets, so the value range need not be known in advance.
    initial_bucket = {"origin": f"floor(signum(value) * log1p(abs(value)) * {BUCKETS})"}
    buckets_df = with_sql_columns(
        aggregate(
            with_sql_columns(get_values(None), initial_bucket),
            [*slot_keys, "origin"],
            bucket_aggs,
        ),
        {
            "below": preceding_count_sql(slot_keys),
            "value_count": f"sum(inside) OVER (PARTITION BY {quote_identifiers(slot_keys)})",
        },
    )
    positions = [
        f"{sql_literal(probability)} * (value_count - 1)"
        for probability in probabilities
    ]
    # Filter first: few buckets contain a target rank, and exploding the ranks for the rest would cost more than the pass.
    buckets_df = buckets_df.filter(
        " OR ".join(
            f"{position} BETWEEN below - 1 AND below + inside" for position in positions
        )
    )
    ranks_sql = ", ".join(
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    buckets_df = with_sql_columns(
        buckets_df, {"rank": f"explode(array_distinct(array({ranks_sql})))"}
    )
    ranges_df = checkpoint(
        buckets_df.filter(contains_rank).select(*map(quote_identifier, state_cols))
    )

    while unresolved_slots := _get_unresolved_slots(
        ranges_df, grouped=bool(group_cols)
    ):
        # Including the initial bucket in the join key limits fan-out to nearby ranks, however many are requested.
        values_df = with_sql_columns(get_values(unresolved_slots), initial_bucket)
        unresolved_df = ranges_df.filter("low < high")
        join_keys = [*slot_keys, "origin"]
        joined_df = (
            lookup_join(values_df, unresolved_df, join_keys, "inner")
            if group_cols
            else values_df.join(broadcast(unresolved_df), join_keys)
        )
        bucket_sql = f"if(inside <= {BUCKETS}, value, floor((value - low) / (high - low) * {BUCKETS}))"
        bucketed_df = with_sql_columns(
            joined_df.filter("value BETWEEN low AND high"), {"bucket": bucket_sql}
        )
        buckets_df = aggregate(
            bucketed_df,
            [*join_keys, "value_count", "rank", "below", "bucket"],
            bucket_aggs,
        )
        refined_df = with_sql_columns(
            buckets_df,
            {"below": f"below + {preceding_count_sql([*slot_keys, 'rank'])}"},
        ).filter(contains_rank)
        ranges_df = checkpoint(
            refined_df.select(*map(quote_identifier, state_cols)).unionByName(
                ranges_df.filter("low = high")
            )
        )
    return ranges_df


def _get_unresolved_slots(ranges_df: DataFrame, grouped: bool) -> set[int]:
    slots_df = ranges_df.filter("low < high").select("slot")
    return {
        row.slot for row in (slots_df.distinct() if grouped else slots_df).collect()
    }
