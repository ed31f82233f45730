"""Topic clustering for an unlabeled corpus: spherical k-means over hashed counts of each document's longer words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from stationcast.llm.corpus import (
    TokenizedTexts,
    to_byte_buffer,
    sizes_to_group_ids,
    map_text_batches,
)

DIMENSIONS = 128
# Shorter words are mostly stop words, which say little about the topic.
MIN_WORD_BYTES = 5
# Languages are hashed into this many buckets, which bounds the model size for any number of languages.
LANGUAGE_BUCKETS = 1024


def _compute_sketches(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    is_long = words.ends - words.starts >= MIN_WORD_BYTES
    hashes = words.hashes()[is_long].view(np.int64)
    text_ids = sizes_to_group_ids(words.counts(words.text_bounds))[is_long]
    signed_counts = np.bincount(
        text_ids * DIMENSIONS + hashes % DIMENSIONS,
        np.sign(hashes),
        len(texts) * DIMENSIONS,
    )
    # Integer sums are order-independent, so the topics don't depend on how the corpus is partitioned.
    quantized = np.rint(
        127 * _l2_normalize(signed_counts.reshape(-1, DIMENSIONS))
    ).astype(np.int8)
    return pa.array([row.tobytes() for row in quantized], pa.binary())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return (
        to_byte_buffer(sketches)[0]
        .view(np.int8)
        .reshape(-1, DIMENSIONS)
        .astype(np.int64)
    )


def word_sketch() -> Column:
    """Return the L2-normalized hashed word counts of ``text``, quantized to one byte per dimension.

    The sketch is all zeros if no word has at least ``MIN_WORD_BYTES`` bytes.
    """
    return map_text_batches(_compute_sketches, "binary")


def _compute_group_means(
    points_df: DataFrame,
    num_groups: int,
    assign_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return the mean vector of each group. ``assign_fn`` maps a batch's columns to vectors and their group ids."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_groups, DIMENSIONS + 1), np.int64)
        for batch in batches:
            vectors, group_ids = assign_fn(*batch.columns)
            np.add.at(
                sums,
                group_ids,
                np.column_stack([vectors, np.ones(len(group_ids), np.int64)]),
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    totals = (
        points_df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros((num_groups, DIMENSIONS + 1))
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def fit_topics(
    df: DataFrame,
    sketch: Column,
    language: Column,
    num_topics: int,
    num_iterations: int,
    seed: int,
) -> Column:
    """Cluster all rows of ``df``, which must already be materialized, and return a column of topic ids.

    Sketches are mean-centered per language first; otherwise the clusters would just separate the languages.
    """
    language_bucket = pmod(xxhash64(language), lit(LANGUAGE_BUCKETS))
    points_df = df.select(sketch.alias("sketch"), language_bucket.alias("slot"))
    language_means = _compute_group_means(
        points_df,
        LANGUAGE_BUCKETS,
        lambda sketches, buckets: (_decode_sketches(sketches), buckets.to_numpy()),
    )
    language_means = np.rint(language_means).astype(np.int8)

    def make_assign_fn(centroids: np.ndarray) -> Callable:
        def assign_to_nearest(
            sketches: pa.Array, buckets: pa.Array
        ) -> tuple[np.ndarray, np.ndarray]:
            vectors = _decode_sketches(sketches) - language_means[buckets.to_numpy()]
            return vectors, (
                vectors @ np.rint(1024 * _l2_normalize(centroids)).T
            ).argmax(axis=1)

        return assign_to_nearest

    assign_fn = make_assign_fn(
        np.random.default_rng(seed).normal(size=(num_topics, DIMENSIONS))
    )
    for _ in range(num_iterations):
        assign_fn = make_assign_fn(
            _compute_group_means(points_df, num_topics, assign_fn)
        )

    def predict_topic(sketches: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(assign_fn(sketches, buckets)[1], pa.int32())

    return arrow_udf(predict_topic, "int")(sketch, language_bucket)
