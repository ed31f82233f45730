"""Link 64-bit fingerprints within a Hamming distance using a Gray-order tree index (after Tang et al., 2015).

When sorted by Gray rank, adjacent fingerprints agree in many bits. Each node of a tree over that order stores the
bits shared by all its fingerprints as ``ones`` and ``zeros`` masks. Wherever two nodes' masks conflict, every pair
under them differs, so the lower bound on distance grows during descent and whole subtrees are pruned at once.

When split into blocks of bits, near-duplicate fingerprints agree on all but at most ``distance`` blocks (Manku et
al., 2007). One tree is built per choice of matching blocks, with that band permuted to the front, and any conflict
within the band also prunes. Spark traverses the levels above the fixed-size pages, and tasks search one pair of
pages at a time, so no bucket or cluster has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate, with_sql_columns
from stationcast.llm.components import merge
from stationcast.llm.corpus import settle
from stationcast.operators.ordering import with_positions
from stationcast.session import get_shuffle_parallelism

# Number of children per node above the page level. Within a page, the tree is binary.
FAN_OUT = 64
# Maximum number of node pairs that a task compares at a time.
MAX_FRONTIER_SIZE = 1 << 15
# Bands are widened until about CHANCE_MATCHES unrelated fingerprints collide on a band, up to MAX_TREES trees.
CHANCE_MATCHES = 512
MAX_TREES = 128


@dataclass(frozen=True)
class BandLayout:
    """A split of fingerprints into equal-width ``blocks``. The layout affects only the cost, not the matches."""

    distance: int
    blocks: int

    @classmethod
    def suited_to(cls, num_fingerprints: int, distance: int) -> BandLayout:
        """Choose a layout. More blocks need more trees but give wider bands, which prevent quadratic cost."""
        block_counts = (
            blocks
            for blocks in range(distance + 1, 65)
            if math.comb(blocks, distance) <= MAX_TREES
        )
        candidates = (cls(distance, blocks) for blocks in block_counts)
        return min(
            candidates,
            key=lambda bands: max(num_fingerprints / 2**bands.bits, CHANCE_MATCHES),
        )

    @property
    def block_bits(self) -> int:
        return 64 // self.blocks

    @property
    def bits(self) -> int:
        """The width in bits of each tree's leading band."""
        return (self.blocks - self.distance) * self.block_bits

    @property
    def orders(self) -> list[tuple[int, ...]]:
        """The block permutation for each tree. Leftover low bits belong to no block and stay in place."""
        all_blocks = range(self.blocks)
        bands = combinations(all_blocks, self.blocks - self.distance)
        return [
            (*band, *(block for block in all_blocks if block not in band))
            for band in bands
        ]

    def arrange(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each ``fingerprint`` into one row per ``tree``, with its permuted bits as ``value``."""
        orders = ", ".join(
            f"array({', '.join(map(str, order))})" for order in self.orders
        )
        width = self.block_bits
        parts = [f"fingerprint & {2 ** (64 % self.blocks) - 1}L"]
        for position in range(self.blocks):
            block = f"shiftrightunsigned(shiftleft(fingerprint, blocks[{position}] * {width}), {64 - width})"
            parts.append(f"shiftleft({block}, {64 - (position + 1) * width})")
        exploded = fingerprints.selectExpr(
            "fingerprint", f"posexplode(array({orders})) AS (tree, blocks)"
        )
        return exploded.selectExpr("tree", f"{' | '.join(parts)} AS value")

    def restore(self, values: np.ndarray, tree: int) -> np.ndarray:
        """Invert a tree's block permutation to recover the original fingerprints."""
        fingerprints = values % 2 ** (64 % self.blocks)
        width = self.block_bits
        for position, block in enumerate(self.orders[tree]):
            fingerprints |= (
                (values << position * width)
                >> (64 - width)
                << (64 - (block + 1) * width)
            )
        return fingerprints.view(np.int64)


def _build_mask_levels(
    values: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the ones and zeros masks for each level of a binary tree over the values, from the leaves up."""
    levels = [(values, ~values)]
    for _ in range(height):
        pair_starts = np.arange(0, len(levels[-1][0]), 2)
        levels.append(
            tuple(np.bitwise_and.reduceat(masks, pair_starts) for masks in levels[-1])
        )
    return levels


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, bands: BandLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs for values in two pages that match on the leading band and are within the Hamming distance.

    If ``left`` and ``right`` are the same array, each pair is yielded once.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_mask_levels(left, height)
    right_levels = _build_mask_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level],
            right_levels[level],
        )
        is_valid = (a < len(left_ones)) & (b < len(right_ones))
        if left is right:
            is_valid &= a <= b if level else a < b
        a, b = a[is_valid], b[is_valid]
        conflicts = left_ones[a] & right_zeros[b] | left_zeros[a] & right_ones[b]
        is_near = (conflicts >> 64 - bands.bits == 0) & (
            np.bitwise_count(conflicts) <= bands.distance
        )
        a, b = a[is_near], b[is_near]
        if level == 0:
            yield a, b
            continue
        a, b = (2 * a[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * b[:, None] + [0, 1, 0, 1]
        ).ravel()
        stack += [
            (level - 1, a[i : i + MAX_FRONTIER_SIZE], b[i : i + MAX_FRONTIER_SIZE])
            for i in range(0, len(a), MAX_FRONTIER_SIZE)
        ]


def _link_pages(
    batches: Iterator[pa.RecordBatch], bands: BandLayout
) -> Iterator[pa.RecordBatch]:
    """Union near pairs as they are found, so each pair of pages emits at most one edge per fingerprint."""
    for batch in batches:
        for tree, page, other_page in zip(
            batch["tree"].to_pylist(), batch["page"], batch["other_page"]
        ):
            left = page.values.to_numpy().view(np.uint64)
            right = (
                other_page.values.to_numpy().view(np.uint64)
                if other_page.is_valid
                else left
            )
            values = left if left is right else np.append(left, right)
            roots = np.arange(len(values))
            for a, b in find_near_pairs(left, right, bands):
                merge(roots, a, b + len(values) - len(right))
            values = bands.restore(values, tree)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"one": values[is_non_root], "other": values[roots[is_non_root]]}
            )


def _build_pages(values: DataFrame, page_size: int) -> DataFrame:
    """Sort each tree's values by Gray rank and split them into numbered pages with their masks."""
    ranked = values.selectExpr("*", "value AS gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = with_sql_columns(
            ranked, {"gray_rank": f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})"}
        )
    paged = with_sql_columns(
        with_positions(ranked, ["tree"], "gray_rank"),
        {"node": f"position DIV {page_size}"},
    )
    page_aggs = {
        "ones": "bit_and(value)",
        "zeros": "bit_and(~value)",
        "page": "sort_array(collect_list(struct(gray_rank, value))).value",
    }
    return aggregate(paged, ["tree", "node"], page_aggs)


def _find_candidate_node_pairs(
    nodes: DataFrame, count: int, bands: BandLayout
) -> DataFrame:
    """Return the pairs ``a <= b`` of each tree's ``count`` nodes not pruned by their own or their ancestors' masks."""
    if count <= 1:
        return nodes.selectExpr("tree", "node AS a", "node AS b")
    mask_aggs = {"ones": "bit_and(ones)", "zeros": "bit_and(zeros)"}
    parents = aggregate(
        with_sql_columns(nodes, {"node": f"node DIV {FAN_OUT}"}),
        ["tree", "node"],
        mask_aggs,
    )
    pairs = _find_candidate_node_pairs(parents, math.ceil(count / FAN_OUT), bands)
    for side in "ab":
        children = f"sequence({side} * {FAN_OUT}, least(({side} + 1) * {FAN_OUT}, {count}) - 1)"
        node_masks = nodes.selectExpr(
            "tree", f"node AS {side}", f"ones AS ones_{side}", f"zeros AS zeros_{side}"
        )
        pairs = with_sql_columns(pairs, {side: f"explode({children})"}).join(
            node_masks, ["tree", side]
        )
    conflicts = "(ones_a & zeros_b | zeros_a & ones_b)"
    is_near = f"shiftrightunsigned({conflicts}, {64 - bands.bits}) = 0 AND bit_count({conflicts}) <= {bands.distance}"
    return pairs.filter(f"a <= b AND {is_near}").select("tree", "a", "b")


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, page_size: int
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``distance``.

    ``fingerprints`` must be materialized and have a ``fingerprint`` column of distinct values.
    """
    count = fingerprints.count()
    bands = BandLayout.suited_to(count, distance)
    pages = settle(_build_pages(bands.arrange(fingerprints), page_size))
    pairs = _find_candidate_node_pairs(
        pages.drop("page"), math.ceil(count / page_size), bands
    )
    pairs = pairs.join(pages.selectExpr("tree", "node AS a", "page"), ["tree", "a"])
    pairs = pairs.join(
        pages.selectExpr("tree", "node AS b", "page AS other_page"), ["tree", "b"]
    )
    page_pairs = with_sql_columns(pairs, {"other_page": "if(a = b, NULL, other_page)"})
    page_pairs = page_pairs.repartition(
        get_shuffle_parallelism(fingerprints.sparkSession), "tree", "a", "b"
    )
    return page_pairs.mapInArrow(
        partial(_link_pages, bands=bands), "one long, other long"
    )
