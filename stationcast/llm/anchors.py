"""Split texts into overlapping segments, so that identical windows always fall in segments with the same key.

A window's anchor is its minimizer: the position whose next bytes have the lowest hash. It depends only on the
window's content. A segment is a run of consecutive windows sharing an anchor, keyed by a hash of the bytes there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationcast.llm.corpus import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    sliding_uint64_view,
    mix64,
)

# Sized so that an offset within a block and a 16-bit hash can be packed into 32 bits.
SCAN_BLOCK_BYTES = 1 << 16


class Segments(NamedTuple):
    """Text segments. Byte offsets index into ``data``, the concatenated texts delimited by ``text_bounds``."""

    data: np.ndarray
    text_bounds: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def count_anchor_positions(window: int) -> int:
    """Count the candidate anchor positions in a window. The rest, about a quarter, is reserved for the key bytes."""
    return window - 8 * max(1, window // 28) + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and the anchor of each run of windows that share an anchor."""
    view = sliding_uint64_view(data)
    num_candidates = count_anchor_positions(window)
    num_windows = len(data) - window + 1
    offsets = np.arange(SCAN_BLOCK_BYTES, dtype=np.uint32)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block_start in range(0, num_windows, SCAN_BLOCK_BYTES - num_candidates):
        block = view[
            block_start : min(
                block_start + SCAN_BLOCK_BYTES - num_candidates, num_windows
            )
            + num_candidates
            - 1
        ]
        packed = (block * GOLDEN_RATIO_64 >> 48).astype(np.uint32) << 16 | offsets[
            : len(block)
        ]
        minimizers = _sliding_minimum(packed, num_candidates)
        changes = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        run_starts.append(block_start + changes)
        anchors.append(
            block_start + (minimizers[changes] % SCAN_BLOCK_BYTES).astype(np.int64)
        )
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    is_new = np.diff(anchors, prepend=-1) != 0
    return run_starts[is_new], anchors[is_new]


def split_into_segments(texts: pa.Array, window: int) -> Segments:
    """Split texts into segments that cover each ``window``-byte substring exactly once and never span two texts."""
    data, bounds = to_byte_buffer(texts)
    run_starts, anchors = _find_anchor_runs(data, window)
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.sort(np.concatenate([run_starts, bounds[:-1], start_limits]))
    text_ids = np.searchsorted(bounds[:-1], splits[:-1], side="right") - 1
    is_valid = (splits[:-1] < start_limits[text_ids]) & (splits[:-1] < splits[1:])
    starts = splits[:-1][is_valid]
    ends = splits[1:][is_valid] + window - 1
    anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]

    keys = np.zeros(len(anchors), np.uint64)
    view = sliding_uint64_view(data)
    for offset in range(0, window - count_anchor_positions(window), 8):
        keys = mix64(keys ^ view[anchors + offset])
    return Segments(
        data, bounds, text_ids[is_valid], starts, ends, anchors, keys.view(np.int64)
    )
