"""Inference and explanations for per-location ensemble members. Models are stored as rows and stay on the executors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate, quote_identifier
from stationcast.functions.lookback import feature_names
from stationcast.models.attribution import compute_shap_values
from stationcast.models.forest import Forest
from stationcast.models.rollout import forecast_recursively
from stationcast.operators.daily import repartition_by_series, with_features
from stationcast.operators.model_input import (
    PERMUTATION_IMPORTANCE_SCHEMA,
    build_forecast_inputs,
    explode_forecast_steps,
    compute_permutation_importance,
    with_feature_array,
)
from stationcast.operators.tasks import map_cogroups, to_list_array, to_matrix
from stationcast.session import get_shuffle_parallelism
from stationcast.settings import ENSEMBLE, ExplanationSettings, Panel


@dataclass(frozen=True)
class EnsembleMembers:
    """Prediction, forecasting and explanation methods over a persisted ``fit_members`` result."""

    fits: DataFrame
    panel: Panel

    def failures(self) -> DataFrame:
        return self.fits.filter("reason IS NOT NULL").select(
            quote_identifier(self.panel.key), "model", "reason"
        )

    def predictions(self) -> DataFrame:
        """Return one row per location, member and test day; ``predicted`` is null where the fit failed."""
        key = quote_identifier(self.panel.key)
        fits_df = repartition_by_series(
            self.fits.select(key, "model", "last_day", "actual", "predicted"),
            self.panel,
        )
        return fits_df.selectExpr(
            "*", "posexplode(actual) AS (place, value)"
        ).selectExpr(
            key,
            "date_add(last_day, place + 1 - size(actual)) AS day",
            "model",
            "value AS actual",
            "predicted[place] AS predicted",
        )

    def held_out_features(self, daily_df: DataFrame) -> DataFrame:
        """Return the feature matrix rows that these members were tested on."""
        key = self.panel.key
        cutoffs_df = aggregate(
            self.fits,
            [key],
            {"last_training_day": "max(date_sub(last_day, size(actual)))"},
        )
        features_df = with_features(
            repartition_by_series(daily_df, self.panel), self.panel
        ).join(cutoffs_df, key)
        return features_df.filter("day > last_training_day").drop("last_training_day")

    def forecast(
        self, daily_df: DataFrame, weights_df: DataFrame, horizon: int
    ) -> DataFrame:
        """Forecast with each member and the ensemble. Tree members' later features use the ensemble's forecast."""
        panel = self.panel
        feature_cols = feature_names(self.panel)

        def forecast_series(fits_table: pa.Table, inputs_table: pa.Table) -> dict:
            members = fits_table.sort_by("model").to_pylist()
            weight_by_model = dict(inputs_table["weights"][0].as_py())
            weights = np.array([weight_by_model[member["model"]] for member in members])
            forecasts = np.array(
                [
                    (member["own_forecast"] or [0.0] * horizon)[:horizon]
                    for member in members
                ]
            )
            forests = {
                i: Forest.from_bytes(member["trees"])
                for i, member in enumerate(members)
                if member["trees"]
            }

            def predict_step(x: np.ndarray, step: int) -> np.ndarray:
                for i, forest in forests.items():
                    forecasts[i, step] = forest.predict(x)[0].clip(
                        members[i]["lowest"], members[i]["highest"]
                    )
                return weights @ forecasts[:, step]

            features = to_matrix(inputs_table["future"]).reshape(1, horizon, -1)
            (ensemble,) = forecast_recursively(
                features,
                to_matrix(inputs_table["recent"]),
                panel,
                feature_cols,
                predict_step,
            )
            fit_succeeded = [member["reason"] is None for member in members]
            return {
                "model": [*(member["model"] for member in members), ENSEMBLE],
                "weight": [*weights, None],
                "last_day": inputs_table["last_day"].to_pylist() * (len(members) + 1),
                "forecast": [
                    values if is_valid else [None] * horizon
                    for values, is_valid in zip(
                        [*forecasts, ensemble], [*fit_succeeded, any(fit_succeeded)]
                    )
                ],
            }

        weight_maps_df = aggregate(
            weights_df,
            [panel.key],
            {"weights": "map_from_entries(collect_list(struct(model, weight)))"},
        )
        inputs_df = build_forecast_inputs(daily_df, panel, horizon, weight_maps_df)
        schema = "model string, weight double, last_day date, forecast array<double>"
        fits_df = repartition_by_series(self.fits.drop("actual", "predicted"), panel)
        return explode_forecast_steps(
            map_cogroups(fits_df, inputs_df, [panel.key], forecast_series, schema),
            panel,
        )

    def _with_own_model(
        self,
        features_df: DataFrame,
        func: Callable[[Forest, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        key = self.panel.key
        trees_df = self.fits.filter("reason IS NULL AND own_forecast IS NULL").select(
            quote_identifier(key), "model", "trees"
        )
        inputs_df = with_feature_array(features_df, self.panel).join(
            trees_df.select(quote_identifier(key), "model"), key
        )
        partition_cols = list(map(quote_identifier, [key, "model"]))
        copartitioned_dfs = (
            df.repartition(
                get_shuffle_parallelism(features_df.sparkSession), *partition_cols
            )
            for df in (trees_df, inputs_df)
        )

        def apply_model(fit_table: pa.Table, series: pa.Table) -> dict:
            return func(Forest.from_bytes(fit_table["trees"][0].as_py()), series)

        return map_cogroups(*copartitioned_dfs, [key, "model"], apply_model, schema)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Apply each tree member to the feature matrix rows for its location."""

        def predict_series(forest: Forest, series: pa.Table) -> dict:
            return {
                "day": series["day"],
                "predicted": forest.predict(to_matrix(series["features"])),
            }

        return self._with_own_model(
            features_df, predict_series, "day date, predicted double"
        )

    def contributions(self, features_df: DataFrame) -> DataFrame:
        """Return the ``features``, SHAP ``contributions`` and ``base_value`` for each row and tree member."""

        def explain_series(forest: Forest, series: pa.Table) -> dict:
            series = series.sort_by("day")
            base_value, shap_values = compute_shap_values(
                forest, to_matrix(series["features"])
            )
            shap_columns = {
                "contributions": to_list_array(shap_values),
                "base_value": np.full(len(shap_values), base_value),
            }
            return {
                "day": series["day"],
                "features": series["features"],
                **shap_columns,
            }

        schema = "day date, features array<double>, contributions array<double>, base_value double"
        return self._with_own_model(features_df, explain_series, schema)

    def shuffles(
        self, features_df: DataFrame, settings: ExplanationSettings
    ) -> DataFrame:
        """Compute permutation importance on the given rows for each location, tree member and feature."""
        key = self.panel.key
        feature_cols = feature_names(self.panel)
        return self._with_own_model(
            features_df,
            lambda forest, series: compute_permutation_importance(
                forest, series, key, feature_cols, settings
            ),
            PERMUTATION_IMPORTANCE_SCHEMA,
        )
