"""Iterative proportional fitting (raking) of sampling probabilities to multiple margins.

A cell is one combination of categories, such as a source, a language and a topic. Each iteration rescales the cell
weights one margin at a time, so that every category's expected token count matches its target. Probabilities are
the weights capped at 1, because documents are sampled without replacement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationcast.functions.columns import (
    aggregate,
    array_literal,
    sql_literal,
    quote_identifier,
    with_sql_columns,
)
from stationcast.llm.corpus import settle
from stationcast.operators.joins import salted_join
from stationcast.sources.files import release

# Without this cap, the weights of a category that can't reach its target would grow without bound.
MAX_WEIGHT = 1e6

Targets = Mapping[str, Mapping[object, float]]


@dataclass(frozen=True)
class RakingSettings:
    # Fraction of all tokens to sample.
    token_share: float = 0.5
    # Exponent applied to category token counts for margins without targets: 1 keeps proportions, 0 makes them uniform.
    smoothing: float = 0.5
    max_sweeps: int = 200
    # Fitting has converged once an iteration changes no probability by more than this.
    tolerance: float = 1e-6
    # Maximum number of cells to fit on the driver. Larger inputs use Spark joins, with the same result.
    cells_in_memory: int = 500_000

    def __post_init__(self):
        if not 0 < self.token_share <= 1:
            raise ValueError(
                "The share of tokens to draw must be above 0 and at most 1"
            )


def _category_id_sql(margin_index: int, value_sql: str) -> str:
    """Return SQL that hashes a margin index and a value to a non-null category ID."""
    return f"xxhash64({margin_index}, string({value_sql}), {value_sql} IS NULL)"


def _compute_token_targets(
    cells: DataFrame, margins: Sequence[str], targets: Targets, settings: RakingSettings
) -> DataFrame:
    """Return the target token count (``goal``) for each ``category`` of every margin."""
    category_cols = ", ".join(f"category{i}" for i in range(len(margins)))
    unpivoted_df = cells.selectExpr(
        f"posexplode(array({category_cols})) AS (margin, category)", "tokens"
    )
    weight_sql = f"pow(tokens, {sql_literal(settings.smoothing)})"
    for i, name in enumerate(margins):
        if name in targets:
            category_ids = ", ".join(
                _category_id_sql(i, sql_literal(None if key is None else str(key)))
                for key in targets[name]
            )
            target_map_sql = f"map_from_arrays(array({category_ids}), {array_literal(targets[name].values())})"
            weight_sql = f"if(margin = {i}, coalesce(try_element_at({target_map_sql}, category), 0D), {weight_sql})"
    category_totals = aggregate(
        unpivoted_df, ["margin", "category"], {"tokens": "sum(tokens)"}
    )
    target_weights = settle(
        with_sql_columns(category_totals, {"wish": f"if(tokens > 0, {weight_sql}, 0D)"})
    )
    scale_sql = f"coalesce(try_divide({sql_literal(settings.token_share)} * sum(tokens), sum(wish)), 0D)"
    scale_by_margin = dict(
        aggregate(target_weights, ["margin"], {"scale": scale_sql}).collect()
    )
    scale_array_sql = array_literal(
        scale_by_margin.get(i, 0) for i in range(len(margins))
    )
    return target_weights.selectExpr(
        "category", f"wish * {scale_array_sql}[margin] AS goal"
    )


def _fit_in_memory(
    cells: DataFrame,
    token_targets: DataFrame,
    keys: Sequence[str],
    settings: RakingSettings,
) -> DataFrame:
    table, token_targets = (
        cells.toArrow().sort_by([(key, "ascending") for key in keys]),
        token_targets.toArrow(),
    )
    categories = [
        pc.index_in(table[key], token_targets["category"]).to_numpy()
        for key in reversed(keys)
    ]
    tokens = table["tokens"].to_numpy()
    target_counts = token_targets["goal"].to_numpy()
    weights = np.full(len(tokens), settings.token_share)
    for _ in range(settings.max_sweeps):
        previous_probs = np.minimum(weights, 1)
        for category in categories:
            expected_counts = np.bincount(category, tokens * np.minimum(weights, 1))[
                category
            ]
            factors = np.divide(
                target_counts[category],
                expected_counts,
                out=np.zeros(len(expected_counts)),
                where=expected_counts > 0,
            )
            weights = np.minimum(weights * factors, MAX_WEIGHT)
        if (
            np.abs(np.minimum(weights, 1) - previous_probs).max(initial=0)
            <= settings.tolerance
        ):
            break
    return settle(
        cells.sparkSession.createDataFrame(
            table.append_column("weight", pa.array(weights))
        )
    )


def _fit_by_joins(
    cells: DataFrame,
    token_targets: DataFrame,
    keys: Sequence[str],
    settings: RakingSettings,
) -> DataFrame:
    cells = with_sql_columns(cells, {"weight": sql_literal(settings.token_share)})
    for _ in range(settings.max_sweeps):
        for key in reversed(keys):
            expected_counts = aggregate(
                cells, [key], {"drawn": "sum(tokens * least(weight, 1D))"}
            )
            joined_df = expected_counts.join(
                token_targets.withColumnRenamed("category", key), key
            )
            factors = settle(
                joined_df.selectExpr(
                    key, "coalesce(try_divide(goal, drawn), 0D) AS factor"
                )
            )
            updates = {"weight": f"least(weight * factor, {sql_literal(MAX_WEIGHT)})"}
            updates |= {"before": "least(weight, 1D)"} if key == keys[-1] else {}
            scaled_df = with_sql_columns(
                salted_join(cells, factors, [key], spread_by=", ".join(keys)), updates
            )
            cells = settle(scaled_df.drop("factor"), cells, factors)
        if cells.filter(
            f"abs(least(weight, 1D) - before) > {sql_literal(settings.tolerance)}"
        ).isEmpty():
            break
    return cells


def calibrate(
    df: DataFrame,
    margins: Sequence[str],
    targets: Targets | None = None,
    settings: RakingSettings = RakingSettings(),
) -> DataFrame:
    """Add a sampling ``probability`` to each row so that the expected ``n_tokens`` matches the marginal targets.

    ``targets`` holds relative weights by margin and value. Values omitted from a specified margin get zero weight,
    and the weights of values absent from the data are redistributed. Null is treated as a distinct value. A category
    with too few tokens is sampled in full, and if margins conflict, the first takes precedence. ``df`` is scanned
    twice.
    """
    targets = targets or {}
    if unknown_margins := set(targets) - set(margins):
        raise ValueError(
            f"Targets were given for {sorted(unknown_margins)}, but the margins are {list(margins)}"
        )
    if any(
        min(weights.values(), default=-1) < 0 or not any(weights.values())
        for weights in targets.values()
    ):
        raise ValueError("A margin's target weights must not be negative or all zero")
    keys = [f"category{i}" for i in range(len(margins))]
    category_exprs = [
        f"{_category_id_sql(i, quote_identifier(name))} AS {keys[i]}"
        for i, name in enumerate(margins)
    ]
    keyed_df = df.drop("probability").selectExpr("struct(*) AS row", *category_exprs)
    cells = settle(
        aggregate(keyed_df, keys, {"tokens": "double(sum(greatest(row.n_tokens, 0)))"})
    )

    fit = _fit_in_memory if cells.count() <= settings.cells_in_memory else _fit_by_joins
    fitted_cells = fit(
        cells, _compute_token_targets(cells, margins, targets, settings), keys, settings
    )
    release(cells)
    weighted_df = salted_join(keyed_df, fitted_cells, keys, spread_by="to_json(row)")
    return weighted_df.selectExpr("row.*", "least(weight, 1D) AS probability")
