"""Exact gradient boosting of decision stumps from a single pass over the data.

Boosting usually scans all rows once per tree. A stump needs only the residual sum in each bin of
each feature, and its update to those sums can be derived from pairwise bin co-occurrence counts.
Spark computes these counts once; every tree is then fitted to the full dataset without rescanning it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from stationcast.functions.columns import sql_literal
from stationcast.operators.quantiles import compute_column_quantiles
from stationcast.operators.tasks import to_list_array, to_matrix
from stationcast.settings import PooledSettings

# Labels are quantized to integer multiples of this step so that sums don't depend on summation order.
LABEL_QUANTIZATION_STEP = 2.0**-20


def _compute_bin_edges(df: DataFrame, num_bins: int) -> np.ndarray:
    """Compute each feature's bin edges from its exact quantiles over all rows."""
    feature_cols = [f"slot{index}" for index in range(len(df.first().features))]
    features_df = df.selectExpr(
        *(f"features[{index}] AS {name}" for index, name in enumerate(feature_cols))
    )
    quantiles = compute_column_quantiles(
        features_df, feature_cols, [edge / num_bins for edge in range(1, num_bins)]
    )
    # Place each edge just above an observed value so floating-point error can't move that value into another bin.
    return np.array([quantiles[name] for name in feature_cols]) + 1e-9


def _compute_histograms(
    df: DataFrame, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute row counts by (feature, bin, feature, bin) and label sums by (feature, bin)."""
    (features_a, features_b), num_bins = np.triu_indices(len(edges)), edges.shape[1] + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((len(features_a), num_bins * num_bins + num_bins))
        for batch in batches:
            bins = [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, to_matrix(batch["features"]).T)
            ]
            labels = np.rint(batch["label"].to_numpy() / LABEL_QUANTIZATION_STEP)
            for histogram, i, j in zip(histograms, features_a, features_b):
                histogram[:-num_bins] += np.bincount(
                    bins[i] * num_bins + bins[j], minlength=num_bins * num_bins
                )
                if i == j:
                    histogram[-num_bins:] += np.bincount(bins[i], labels, num_bins)
        yield pa.record_batch(
            {"pair": np.arange(len(features_a)), "tally": to_list_array(histograms)}
        )

    partials_df = df.select("features", "label").mapInArrow(
        aggregate_partition, "pair bigint, tally array<double>"
    )
    totals_df = partials_df.groupBy("pair").agg(
        vector_to_array(Summarizer.sum(array_to_vector(partials_df["tally"]))).alias(
            "tally"
        )
    )
    # Only one row per feature pair is collected to the driver, regardless of the input size.
    histograms = to_matrix(totals_df.toArrow().sort_by("pair")["tally"])
    counts = np.empty((len(edges), num_bins, len(edges), num_bins))
    pair_counts = histograms[:, :-num_bins].reshape(-1, num_bins, num_bins)
    counts[features_a, :, features_b], counts[features_b, :, features_a] = (
        pair_counts,
        pair_counts.transpose(0, 2, 1),
    )
    return (
        counts,
        histograms[features_a == features_b, -num_bins:] * LABEL_QUANTIZATION_STEP,
    )


def fit_stumps(df: DataFrame, settings: PooledSettings) -> DataFrame:
    """Fit stumps to ``label`` on ``features``, an array without nulls. Return one row per tree; the first is the mean."""
    edges = _compute_bin_edges(df, settings.bins)
    counts, label_sums = _compute_histograms(df, edges)
    # Statistics below are cumulative over the rows left of each edge; the last position covers all rows.
    joint_counts = counts.cumsum(axis=1).cumsum(axis=3)
    residuals = label_sums.cumsum(axis=1)
    left_counts = joint_counts[0, -1]
    total = joint_counts[0, -1, 0, -1]
    mean = residuals[0, -1] / total
    residuals -= mean * left_counts
    trees = [(0, 0.0, mean, mean)]
    is_valid_split = (
        np.minimum(left_counts, total - left_counts) >= settings.min_leaf_rows
    )
    for _ in range(settings.rounds if is_valid_split.any() else 0):
        gains = np.where(
            is_valid_split,
            residuals**2 / np.maximum(left_counts * (total - left_counts), 1),
            -1,
        )
        best_split = np.unravel_index(gains.argmax(), gains.shape)
        step = settings.learning_rate * residuals[best_split]
        left_value = step / left_counts[best_split]
        right_value = -step / (total - left_counts[best_split])
        residuals -= left_value * joint_counts[best_split] + right_value * (
            left_counts - joint_counts[best_split]
        )
        trees.append((best_split[0], edges[best_split], left_value, right_value))
    columns = dict(
        zip(("slot", "threshold", "if_left", "if_right"), map(np.array, zip(*trees)))
    )
    return df.sparkSession.createDataFrame(
        pa.table({"tree": np.arange(len(trees)), **columns})
    )


def stump_prediction_sql(trees: DataFrame) -> str:
    """Build a SQL expression that sums the trees' predictions for ``features``, with one term per distinct split."""
    intercept, deltas = 0.0, {}
    for tree in sorted(trees.collect()):
        intercept += tree.if_left
        deltas[tree.slot, tree.threshold] = (
            deltas.get((tree.slot, tree.threshold), 0.0) + tree.if_right - tree.if_left
        )
    terms = (
        f"if(features[{index}] > {sql_literal(threshold)}, {sql_literal(delta)}, 0D)"
        for (index, threshold), delta in deltas.items()
    )
    return f"aggregate(array({', '.join([sql_literal(intercept), *terms])}), 0D, (total, term) -> total + term)"
