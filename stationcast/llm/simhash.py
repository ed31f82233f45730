"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate
from stationcast.llm.components import connected_components
from stationcast.llm.corpus import (
    ROW_KEY_SQL,
    TokenizedTexts,
    sizes_to_group_ids,
    map_text_batches,
    settle,
)
from stationcast.llm.gray_index import find_spanning_edges
from stationcast.operators.joins import salted_join
from stationcast.sources.files import scratch_scope

SHINGLES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 4
    max_distance: int = 4
    # These sizes limit memory usage per task and do not affect the result.
    page_size: int = 2048
    links_per_task: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle has at least one word, and the distance is 0 to 63 bits"
            )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes (seed 42).

    ASCII letters are lowercased and words are joined by single spaces. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Normalize whitespace to exactly one space after each word, so every shingle is a contiguous slice.
    normalized = np.where(
        (words.data >= 0x09) & (words.data <= 0x0D), np.uint8(0x20), words.data
    )
    keep_mask = normalized != 0x20
    keep_mask[words.ends] = True
    text_bytes = normalized[keep_mask].tobytes()
    word_starts = np.append(0, np.cumsum(words.ends - words.starts + 1))

    word_counts = words.counts(words.text_bounds)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts, word_counts - shingle_widths + 1, 0)
    text_ids = sizes_to_group_ids(shingle_counts)
    first_words = (
        np.arange(len(text_ids))
        + (np.cumsum(word_counts - shingle_counts) - (word_counts - shingle_counts))[
            text_ids
        ]
    )
    starts = word_starts[first_words]
    ends = word_starts[first_words + shingle_widths[text_ids]] - 1

    bit_counts = np.zeros((len(texts), 8, 8))
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        shingles = [
            text_bytes[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles)
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                text_ids[batch_slice] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _grouped(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's ``root`` and each root's ``leader`` (its lowest-ID row)."""
    fingerprint_col = map_text_batches(
        partial(compute_fingerprints, shingle_words=settings.shingle_words), "long"
    )
    fingerprints = settle(
        docs.selectExpr(f"{ROW_KEY_SQL} AS row", "text").select(
            "row", fingerprint_col.alias("fingerprint")
        )
    )
    # Deduplicate by fingerprint, so any number of exact duplicates becomes a single index entry.
    distinct_df = settle(
        aggregate(
            fingerprints,
            ["fingerprint"],
            {"first": "min(struct(row.doc_id IS NULL AS has_no_id, row))"},
        )
    )
    edges = find_spanning_edges(distinct_df, settings.max_distance, settings.page_size)
    components = connected_components(edges, settings.links_per_task).withColumnRenamed(
        "node", "fingerprint"
    )
    joined_df = distinct_df.join(components, "fingerprint", "left")
    roots = settle(
        joined_df.selectExpr(
            "fingerprint", "coalesce(root, fingerprint) AS root", "first"
        ),
        distinct_df,
    )
    return (
        fingerprints,
        roots.drop("first"),
        settle(aggregate(roots, ["root"], {"leader": "min(first).row"})),
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits stored as a long) and ``component_id`` for each input row.

    Rows are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest ID in the connected component, and is null only if all of its IDs are null.
    Texts without words, including nulls, have fingerprint 0 and are matched like any other. Sharing an ID does not
    connect two rows. Empty input produces empty output.
    """
    fingerprints, roots, representatives = _grouped(docs, settings)
    components = salted_join(roots, representatives, ["root"], spread_by="fingerprint")
    members = salted_join(fingerprints, components, ["fingerprint"], spread_by="row")
    return members.selectExpr(
        "row.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest ID, with ties broken by row hash."""
    with scratch_scope() as retain:
        *_, representatives = _grouped(docs, settings)
        retain(representatives)
    # Duplicate rows are combined map-side, before the shuffle. The join only reuses that shuffle if the join key
    # needs no cast. A struct key read back from storage would need one, so use a string key.
    keyed_df = docs.selectExpr(
        f"string({ROW_KEY_SQL}) AS key",
        "struct(*) AS doc",
        "to_json(struct(* EXCEPT (text))) AS rest",
    )
    distinct_df = aggregate(keyed_df, ["key"], {"doc": "min_by(doc, xxhash64(rest))"})
    return distinct_df.join(
        representatives.selectExpr("string(leader) AS key").hint("merge"), "key"
    ).select("doc.*")
