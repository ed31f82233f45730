"""Array-based tree ensemble representation shared by fitted, stored and isolation trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

LEAF = -1

# Rows are processed in blocks of about this many array elements, so that each block fits in the CPU cache.
BLOCK_CELLS = 1 << 15

# Serialization format: these arrays concatenated in order, with these little-endian dtypes.
SAVED_ARRAYS = {"value": "<f8", "cover": "<i4", "feature": "<i2"}


class Nodes(NamedTuple):
    """Nodes of one or more trees in level order, with siblings adjacent."""

    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    output: np.ndarray
    cover: np.ndarray
    gain: np.ndarray


def blocks(
    count: int, cells_per_item: int, cells_per_block: int = BLOCK_CELLS
) -> Iterator[slice]:
    """Split ``range(count)`` into slices that each cover about ``cells_per_block`` array elements."""
    step = max(1, cells_per_block // max(1, cells_per_item))
    return (slice(start, start + step) for start in range(0, count, step))


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` without its bounds check, which is twice as fast. ``indices`` must be valid."""
    return values.take(indices, axis, mode="wrap")


class Forest:
    """An ensemble of binary trees whose leaf outputs sum to the prediction.

    The roots are stored first, then the two children of each split, in the order of the splits. Three
    arrays therefore describe a model: ``feature`` (``LEAF`` at leaves), ``value`` (a split's
    threshold or a leaf's output) and ``cover`` (training row count). A value that is missing or at most
    the threshold goes left.
    """

    def __init__(self, feature: np.ndarray, value: np.ndarray, cover: np.ndarray):
        self.feature = np.asarray(feature, dtype=np.int16)
        self.value = np.asarray(value, dtype=np.float64)
        self.cover = np.asarray(cover, dtype=np.int64)
        self.is_split = self.feature != LEAF
        self.tree_count = len(self.feature) - 2 * int(self.is_split.sum())
        # A leaf points to itself, so all trees can be traversed in lockstep down to the maximum depth.
        first_child = self.tree_count + 2 * (np.cumsum(self.is_split) - 1)
        self.left = np.where(self.is_split, first_child, np.arange(len(self.feature)))
        self.column = np.maximum(self.feature, 0).astype(np.intp)
        self.threshold = np.where(self.is_split, self.value, np.inf)
        self.splits = np.flatnonzero(self.is_split)
        self.depth, node = 0, len(self.feature) - 1
        while node >= self.tree_count:
            self.depth, node = self.depth + 1, self.parent(node)

    @classmethod
    def of(cls, trees: Iterable[Nodes]) -> Forest:
        """Merge separately trained trees into one model."""
        nodes = Nodes(*map(np.concatenate, zip(*trees)))
        order = np.argsort(nodes.depth, kind="stable")
        value = np.where(nodes.feature == LEAF, nodes.output, nodes.threshold)
        return cls(nodes.feature[order], value[order], nodes.cover[order])

    def to_bytes(self) -> bytes:
        return b"".join(
            getattr(self, name).astype(dtype).tobytes()
            for name, dtype in SAVED_ARRAYS.items()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        num_nodes = len(data) // np.dtype(list(SAVED_ARRAYS.items())).itemsize
        (arrays,) = np.frombuffer(
            data, [(name, dtype, (num_nodes,)) for name, dtype in SAVED_ARRAYS.items()]
        )
        return cls(**{name: arrays[name].copy() for name in SAVED_ARRAYS})

    def parent(self, node: np.ndarray) -> np.ndarray:
        """Return the parent index of each node. The nodes must not be roots."""
        return self.splits[(node - self.tree_count) // 2]

    def walk(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, level by level, the current node of each row (axis 0) in each tree (axis 1)."""
        flat_x = np.ascontiguousarray(x, dtype=np.float64).ravel()
        row_offset = np.arange(len(x))[:, None] * x.shape[1]
        node = np.tile(np.arange(self.tree_count), (len(x), 1))
        for _ in range(self.depth):
            yield node
            goes_right = take_unchecked(
                flat_x, take_unchecked(self.column, node) + row_offset
            ) > take_unchecked(self.threshold, node)
            node = take_unchecked(self.left, node) + goes_right
        yield node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one prediction for each row of ``x``."""
        predictions = np.empty(len(x))
        for row_slice in blocks(len(x), self.tree_count):
            for node in self.walk(x[row_slice]):
                leaf = node
            predictions[row_slice] = take_unchecked(self.value, leaf).sum(axis=1)
        return predictions
