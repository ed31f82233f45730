"""Score document quality as the length-weighted mean of per-line predictions from a conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stationcast.functions.columns import aggregate
from stationcast.llm.corpus import map_text_batches, settle
from stationcast.llm.crf import LinearChainCRF
from stationcast.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from stationcast.operators.tasks import to_ragged_list_array
from stationcast.sources.files import collect_as_literal_df, release


@dataclass(frozen=True)
class TrainingSettings:
    # Training uses a hash-based sample of whole labelled documents within both limits. Scoring covers all documents.
    max_documents: int = 8_000
    max_lines: int = 100_000
    penalty: float = 1.0
    seed: int = 42


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    return to_ragged_list_array(
        np.repeat(lines.texts, FEATURE_COUNT), lines.features.ravel(), len(texts)
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Collect the line ``features`` and ``label`` of the sampled documents, ordered by a seeded hash of their ids."""
    id_hash_sql = f"xxhash64({settings.seed}, doc_id)"
    valid_labels_df = labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    majority_labels_df = aggregate(
        valid_labels_df, ["doc_id"], {"label": "int(avg(quality) >= 0.5)"}
    )
    sampled_labels_df = collect_as_literal_df(
        majority_labels_df.orderBy(expr(id_hash_sql), "doc_id").limit(
            settings.max_documents
        )
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id")
    texts = aggregate(texts, ["doc_id", "label"], {"text": "max(text)"})
    features_df = settle(
        texts.select(
            "doc_id",
            "label",
            map_text_batches(_extract_flat_features, "array<float>").alias("features"),
        )
    )

    line_counts = features_df.selectExpr(
        id_hash_sql, "doc_id", f"size(features) DIV {FEATURE_COUNT}"
    ).collect()
    remaining_lines = settings.max_lines
    selected_hashes = []
    for id_hash, _, num_lines in sorted(line_counts):
        if num_lines <= remaining_lines:
            remaining_lines -= num_lines
            selected_hashes.append(id_hash)
    selected_hashes = docs.sparkSession.createDataFrame(
        pa.table({"ticket": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        features_df.selectExpr("*", f"{id_hash_sql} AS ticket")
        .join(broadcast(selected_hashes), "ticket", "semi")
        .toArrow()
    )
    release(features_df)
    return sample.sort_by("ticket")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LinearChainCRF:
    """Train the model on ``labels`` (``doc_id``, ``quality`` 0 or 1), using only features of the text.

    Each line inherits its document's label. About half the documents are concatenated to another, so the model also
    sees transitions between good and bad text. Null labels are ignored, and multiple labels for an id are resolved by
    majority vote, with ties counted as good. If an id has several texts, ``max(text)`` is used. With no labelled
    lines, the model predicts 0.5 for every line.
    """
    sample = _collect_training_sample(docs, labels, settings)
    line_counts = pc.list_value_length(sample["features"]).to_numpy() // FEATURE_COUNT
    chain_ids = np.repeat(np.cumsum(sample["ticket"].to_numpy() % 2), line_counts)
    is_first = np.diff(chain_ids, prepend=-1) != 0
    features = add_neighbour_features(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, FEATURE_COUNT),
        is_first,
    )
    if not len(features):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    return LinearChainCRF.fit(
        features,
        np.repeat(sample["label"].to_numpy(), line_counts),
        is_first,
        settings.penalty,
    )


def _predict_line_probabilities(
    lines: LineFeatures, model: LinearChainCRF
) -> np.ndarray:
    return model.marginals(
        add_neighbour_features(lines.features, lines.is_first), lines.is_first
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the length-weighted mean of each line's probability of being good.

    Null and blank texts score 0. Each row is scored independently on its full text. Empty input returns an empty
    DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        weighted_sums = np.bincount(
            lines.texts,
            lines.lengths * _predict_line_probabilities(lines, model),
            len(texts),
        )
        # Round off floating-point noise, which varies with the other texts in the batch.
        return pa.array(
            np.round(
                weighted_sums
                / np.maximum(np.bincount(lines.texts, lines.lengths, len(texts)), 1),
                9,
            )
        )

    return docs.withColumn("score", map_text_batches(score_batch, "double"))


def label_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``lines`` column with each non-blank line's zero-based ``number``, ``probability`` and ``good`` flag."""

    def label_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        probabilities = _predict_line_probabilities(lines, model)
        predictions = pa.StructArray.from_arrays(
            [lines.numbers, probabilities, probabilities >= 0.5],
            ["number", "probability", "good"],
        )
        return to_ragged_list_array(lines.texts, predictions, len(texts))

    return docs.withColumn(
        "lines",
        map_text_batches(
            label_batch,
            "array<struct<number: long, probability: double, good: boolean>>",
        ),
    )
