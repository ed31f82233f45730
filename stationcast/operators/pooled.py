"""A single gradient-boosted model for all locations, with distributed training.

Decision stumps are fitted in a single pass over the data. Deeper trees are slightly more accurate,
but are delegated to MLlib, which scans the data once per level of each tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationcast.functions.columns import sql_literal, quote_identifier
from stationcast.functions.lookback import feature_names
from stationcast.operators.encoding import encode, fit_dictionaries
from stationcast.operators.stumps import fit_stumps, stump_prediction_sql
from stationcast.session import get_shuffle_parallelism
from stationcast.settings import Panel, PooledSettings
from stationcast.sources import files, store

# Fill value for missing features. It is below every real measurement, so a single split isolates it.
MISSING_SENTINEL = -1e6
# Approximate minimum number of rows per training task, to amortize the fixed per-task overhead.
ROWS_PER_TASK = 25_000


def _build_model_inputs(
    features_df: DataFrame, codes_df: DataFrame, panel: Panel
) -> DataFrame:
    """Difference the target and level features against their latest lag so they are comparable across climates."""
    input_exprs = {
        name: quote_identifier(name)
        for name in [panel.target, *feature_names(panel), f"{panel.key}_encoded"]
    }
    latest_lag, *older_lags = sorted(panel.lags)
    for name in panel.variables:
        for suffix in [
            "",
            *(f"_lag_{lag}" for lag in older_lags),
            *(f"_roll_mean_{window_size}" for window_size in panel.windows),
        ]:
            input_exprs[
                name + suffix
            ] += f" - {quote_identifier(f'{name}_lag_{latest_lag}')}"
    label_sql = input_exprs.pop(panel.target)
    latest_target_col = quote_identifier(f"{panel.target}_lag_{latest_lag}")
    features_sql = ", ".join(
        f"coalesce(double({expr}), {sql_literal(MISSING_SENTINEL)})"
        for expr in input_exprs.values()
    )
    return encode(features_df, codes_df, [panel.key]).selectExpr(
        quote_identifier(panel.key),
        "day",
        f"{quote_identifier(panel.target)} AS actual",
        f"{label_sql} AS label",
        f"array({features_sql}) AS features",
        f"{latest_target_col} AS latest",
    )


def _to_ml_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


@dataclass(frozen=True)
class PooledModel:
    """A pooled model persisted in ``folder`` along with its ``location_codes`` table."""

    folder: str
    panel: Panel

    def fit(self, train_df: DataFrame, settings: PooledSettings, seed: int) -> None:
        """Fit the model on a non-empty feature matrix and save it."""
        row_key = [self.panel.key, "day"]
        codes_df = fit_dictionaries(train_df, [self.panel.key])
        inputs_df = files.materialize(
            _build_model_inputs(train_df, codes_df, self.panel)
        )
        num_partitions = min(
            get_shuffle_parallelism(train_df.sparkSession),
            math.ceil(train_df.count() / ROWS_PER_TASK),
        )
        model_dir = files.unique_name("stumps" if settings.max_depth == 1 else "mllib")
        if settings.max_depth == 1:
            fit_stumps(inputs_df.coalesce(num_partitions), settings).coalesce(
                1
            ).write.parquet(f"{self.folder}/{model_dir}")
        else:
            # MLlib's binning depends on partitioning and row order, and it fits each tree to twice the residual.
            partitioned_df = inputs_df.repartition(
                num_partitions, *map(quote_identifier, row_key)
            ).sortWithinPartitions(*map(quote_identifier, row_key))
            GBTRegressor(
                maxIter=settings.rounds,
                stepSize=settings.learning_rate / 2,
                maxDepth=settings.max_depth,
                minInstancesPerNode=settings.min_leaf_rows,
                maxBins=settings.bins,
                seed=seed,
            ).fit(_to_ml_vectors(partitioned_df)).save(f"{self.folder}/{model_dir}")
        files.release(inputs_df)
        # The codes reference the model directory and are written last, so an interrupted run can't leave them out of sync.
        store.save(
            codes_df.withColumn("trees", lit(model_dir)), self.folder, "location_codes"
        )

    def predictions(self, features_df: DataFrame) -> DataFrame:
        """Predict each row of a feature matrix, including locations not seen during training."""
        codes_df = store.load(features_df.sparkSession, self.folder, "location_codes")
        model_dir = codes_df.first().trees
        inputs_df = _build_model_inputs(features_df, codes_df, self.panel)
        if model_dir.startswith("stumps"):
            stumps_df = features_df.sparkSession.read.parquet(
                f"{self.folder}/{model_dir}"
            )
            predictions_df = inputs_df.withColumn(
                "prediction", F.expr(stump_prediction_sql(stumps_df))
            )
        else:
            predictions_df = GBTRegressionModel.load(
                f"{self.folder}/{model_dir}"
            ).transform(_to_ml_vectors(inputs_df))
        return predictions_df.selectExpr(
            quote_identifier(self.panel.key),
            "day",
            "actual",
            "latest + prediction AS predicted",
        )
