"""Inference with externally trained tree models that are shared by all locations."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    posexplode_outer,
)

from stationcast.functions.columns import (
    aggregate,
    array_literal,
    quote_identifier,
    with_sql_columns,
)
from stationcast.functions.lookback import feature_names
from stationcast.models.attribution import compute_shap_values
from stationcast.models.forest import LEAF, Forest, Nodes
from stationcast.models.rollout import forecast_recursively
from stationcast.operators.model_input import (
    PERMUTATION_IMPORTANCE_SCHEMA,
    build_forecast_inputs,
    compute_permutation_importance,
    with_feature_array,
)
from stationcast.operators.tasks import map_groups, to_list_array, to_matrix
from stationcast.settings import ExplanationSettings, Panel
from stationcast.sources.files import materialize, release

# Tasks need complete models, so they are serialized in the task closure; this many nodes take about 100 MB.
MAX_NODES = 2_000_000


def _to_level_order(tree: Row, feature_indices: dict[str, int]) -> Nodes:
    ordered_nodes = []
    queue = deque([(0, tree.nodes[0])])
    while queue:
        depth, node = queue.popleft()
        cover = node.cover
        # A feature absent from the table is always missing, so its splits always take the left branch.
        while node.feature is not None and node.feature not in feature_indices:
            node = tree.nodes[node.left_child]
        if node.feature is None:
            ordered_nodes.append(
                (depth, LEAF, 0.0, tree.tree_weight * node.leaf_value, cover, 0.0)
            )
        else:
            ordered_nodes.append(
                (depth, feature_indices[node.feature], node.threshold, 0.0, cover, 0.0)
            )
            queue.extend(
                (depth + 1, tree.nodes[child])
                for child in (node.left_child, node.right_child)
            )
    return Nodes(*map(np.array, zip(*ordered_nodes)))


class _ModelShard:
    """A group of complete models small enough to be serialized in one task closure."""

    def __init__(self, trees: DataFrame, panel: Panel):
        self.panel = panel
        self.features = feature_names(panel)
        feature_indices = {name: index for index, name in enumerate(self.features)}
        trees_by_model = {}
        for tree in sorted(
            trees.collect(), key=lambda tree: (tree.model, tree.tree_id)
        ):
            trees_by_model.setdefault(tree.model, []).append(
                _to_level_order(tree, feature_indices)
            )
        self.names = list(trees_by_model)
        self._forests = [
            Forest.of(model_trees) for model_trees in trees_by_model.values()
        ]

    def _per_model(self, days: DataFrame, results: Column) -> DataFrame:
        features_df = with_feature_array(days, self.panel).filter(lit(bool(self.names)))
        # A non-outer explode would make Spark evaluate the UDF a second time to filter out empty arrays early.
        exploded_df = features_df.select(
            "*", posexplode_outer(results).alias("slot", "result")
        )
        return exploded_df.withColumn(
            "model", expr(f"string({array_literal(self.names)}[slot])")
        )

    def predictions(self, days: DataFrame) -> DataFrame:
        forests = self._forests

        @arrow_udf("array<double>")
        def predict(features: pa.Array) -> pa.Array:
            x = to_matrix(features)
            return to_list_array(
                np.column_stack([forest.predict(x) for forest in forests])
            )

        return self._per_model(days, predict("features")).selectExpr(
            quote_identifier(self.panel.key),
            "day",
            "model",
            "actual",
            "result AS predicted",
        )

    def rolled(self, future: Column, shares: Column, steps: int) -> Column:
        """Forecast recursively from ``recent`` values and ``future`` features, weighting the models by ``shares``."""
        panel = self.panel
        names = self.features
        forests = self._forests

        @arrow_udf("array<double>")
        def forecast_batch(
            future: pa.Array, recent: pa.Array, shares: pa.Array
        ) -> pa.Array:
            weighted_forests = list(zip(forests, to_matrix(shares).T))

            def predict_ensemble(x: np.ndarray, _: int) -> np.ndarray:
                return sum(
                    weight * forest.predict(x) for forest, weight in weighted_forests
                )

            features = to_matrix(future).reshape(len(future), steps, -1)
            return to_list_array(
                forecast_recursively(
                    features, to_matrix(recent), panel, names, predict_ensemble
                )
            )

        return forecast_batch(future, "recent", shares)

    def contributions(self, days: DataFrame) -> DataFrame:
        forests = self._forests
        num_features = len(self.features)

        @arrow_udf("array<array<double>>")
        def explain(features: pa.Array) -> pa.Array:
            x = to_matrix(features)
            shap_values = np.stack(
                [compute_shap_values(forest, x)[1] for forest in forests], axis=1
            )
            return to_list_array(shap_values)

        base_values = [
            compute_shap_values(forest, np.empty((0, num_features)))[0]
            for forest in forests
        ]
        return self._per_model(days, explain("features")).selectExpr(
            quote_identifier(self.panel.key),
            "model",
            "day",
            "features",
            "result AS contributions",
            f"double({array_literal(base_values)}[slot]) AS base_value",
        )

    def shuffles(self, days: DataFrame, settings: ExplanationSettings) -> DataFrame:
        forests = self._forests
        model_names = self.names
        names = self.features
        key = self.panel.key

        def compute_importance(series: pa.Table) -> dict:
            return compute_permutation_importance(
                forests[model_names.index(series["model"][0].as_py())],
                series,
                key,
                names,
                settings,
            )

        model_col = explode(
            expr(f"cast({array_literal(model_names)} AS array<string>)")
        )
        features_df = with_feature_array(days, self.panel).withColumn(
            "model", model_col
        )
        return map_groups(
            features_df,
            [key, "model"],
            compute_importance,
            PERMUTATION_IMPORTANCE_SCHEMA,
        )


class StoredModels:
    """Models loaded from a table with one row per tree (``tree_id``, ``model``, ``tree_weight``, ``nodes``).

    The models are split into shards of at most ``MAX_NODES`` nodes, and no task receives more than one shard.
    """

    def __init__(
        self, trees: DataFrame, panel: Panel, only: Sequence[str] | None = None
    ):
        if only is not None:
            trees = trees.filter(col("model").isin(list(only)))
        groups, remaining_capacity = [[]], MAX_NODES
        for name, node_count in sorted(
            aggregate(trees, ["model"], {"nodes": "sum(size(nodes))"}).collect()
        ):
            if node_count > MAX_NODES:
                raise ValueError(
                    f"The model {name!r} has {node_count} nodes, but a task holds at most {MAX_NODES}"
                )
            if node_count > remaining_capacity:
                groups, remaining_capacity = [*groups, []], MAX_NODES
            groups[-1].append(name)
            remaining_capacity -= node_count
        self.panel = panel
        self.names = [name for group in groups for name in group]
        self._parts = [
            _ModelShard(trees.filter(col("model").isin(group)), panel)
            for group in groups
        ]

    def _from_all_parts(
        self, df: DataFrame, func: Callable[[_ModelShard, DataFrame], DataFrame]
    ) -> DataFrame:
        if len(self._parts) == 1:
            return func(self._parts[0], df)
        # Materialize each result: the branches of a union would share one stage, sending all shards to every task.
        df = materialize(df)
        results = [materialize(func(shard, df)) for shard in self._parts]
        release(df)
        return reduce(DataFrame.unionByName, results)

    def predictions(self, days: DataFrame) -> DataFrame:
        """Return each model's prediction for every row of a feature matrix."""
        return self._from_all_parts(days, _ModelShard.predictions)

    def contributions(self, days: DataFrame) -> DataFrame:
        """Return the ``features``, their SHAP ``contributions`` and the ``base_value`` per row and model."""
        return self._from_all_parts(days, _ModelShard.contributions)

    def shuffles(self, days: DataFrame, settings: ExplanationSettings) -> DataFrame:
        """Compute permutation importance (the increase in error on ``days``) per location, model and feature."""
        return self._from_all_parts(
            days, partial(_ModelShard.shuffles, settings=settings)
        )

    def forecast(
        self, daily_df: DataFrame, horizon: int, weights: DataFrame | None = None
    ) -> DataFrame:
        """Forecast each series recursively with the ensemble, returning its ``last_day`` and a ``forecast`` per step.

        ``weights`` has a ``weight`` for each location and model; if omitted, the models are weighted equally.
        """
        key = self.panel.key
        sorted_weights_sql = "sort_array(collect_list(struct(model, weight))).weight"
        weight_arrays_df = (
            None
            if weights is None
            else aggregate(weights, [key], {"shares": sorted_weights_sql})
        )
        df = build_forecast_inputs(
            daily_df, self.panel, horizon, weight_arrays_df
        ).filter(lit(bool(self.names)))
        if weights is None:
            df = df.withColumn(
                "shares",
                array_repeat(lit(1 / max(1, len(self.names))), len(self.names)),
            )
        if len(self._parts) == 1:
            df = df.withColumn(
                "forecast", self._parts[0].rolled(col("future"), col("shares"), horizon)
            )
        else:
            df = self._roll_in_turns(df, horizon)
        return df.select(quote_identifier(key), "last_day", "forecast")

    def _roll_in_turns(self, df: DataFrame, horizon: int) -> DataFrame:
        """Forecast with one pass per step and shard, since each step needs every model's weighted prediction."""
        df = materialized_df = materialize(
            with_sql_columns(
                df, {"forecast": "cast(array() AS array<double>)", "blend": "0D"}
            )
        )
        for step in range(1, horizon + 1):
            for shard in self._parts:
                shard_weights = F.slice(
                    "shares", self.names.index(shard.names[0]) + 1, len(shard.names)
                )
                shard_prediction = shard.rolled(
                    F.slice("future", step, 1), shard_weights, 1
                )[0]
                df = materialize(
                    df.withColumn("blend", col("blend") + shard_prediction)
                )
                release(materialized_df)
                materialized_df = df
            recent_sql = "slice(array_append(recent, blend), 2, size(recent))"
            df = with_sql_columns(
                df,
                {
                    "recent": recent_sql,
                    "forecast": "array_append(forecast, blend)",
                    "blend": "0D",
                },
            )
        return df
