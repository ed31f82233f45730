"""Tree training on a few hundred rows: one location's training days, or one isolation forest sample.

MLlib distributes a single fit across the cluster, whereas this workload has many small fits. Each runs
inside one task, and all nodes at the same depth are split together with a few vectorised operations.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from stationcast.models.forest import LEAF, Forest, Nodes, blocks, take_unchecked
from stationcast.settings import BoostingSettings, ForestSettings

# Trees are trained in batches of about this many rows in total.
BOOSTING_BATCH_ROWS = 1 << 13
FOREST_BATCH_ROWS = 1 << 14
# Split search runs on blocks of about this many values so that they fit in the CPU cache.
SEARCH_CELLS = 1 << 16
# Nodes up to this size use odd-even transposition sort, which is faster than one sort call per node and feature.
EXCHANGE_ROWS = 5


class TreeLevel(NamedTuple):
    """Splittable nodes at one depth: row indices and targets grouped by node, with each node's offset and size."""

    rows: np.ndarray
    target: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


# Takes all targets and a level; returns each node's feature, threshold and gain (0 if it can't be split).
Splitter = Callable[[np.ndarray, TreeLevel], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _sort_nodes(keys: np.ndarray, sizes: np.ndarray) -> None:
    """Sort each node's segment of keys (axis 1) for every feature (axis 0), in place."""
    start = 0
    for size, group in groupby(sizes.tolist()):
        count = len(list(group))
        segments = keys[:, start : start + count * size].reshape(-1, count, size)
        start = start + count * size
        if size > EXCHANGE_ROWS or count < size * size:
            segments.sort()
            continue
        columns = list(np.ascontiguousarray(segments.transpose(2, 0, 1)))
        for sort_pass in range(size):
            for i in range(sort_pass % 2, size - 1, 2):
                pair = columns[i : i + 2]
                columns[i : i + 2] = np.minimum(*pair), np.maximum(*pair)
        np.stack(columns, axis=2, out=segments)


def make_best_splitter(
    matrices: Sequence[np.ndarray],
    rng: np.random.Generator,
    min_leaf: int = 1,
    ridge: float = 0.0,
) -> Splitter:
    """Return a splitter that searches all features and thresholds for the largest squared error reduction.

    ``matrices`` holds one feature matrix per series, with rows indexed consecutively across them.
    All rows of a node must belong to the same series.
    """
    lengths, n_features = [len(x) for x in matrices], matrices[0].shape[1]
    # A sort key packs a value's rank within its series (high bits) and the row's target (low bits).
    # Longer series leave fewer bits for the target.
    key_type = np.uint32 if max(lengths) <= 1 << 14 else np.uint64
    bits = [
        31 - ((length - 1) // 2).bit_length() if key_type is np.uint32 else 32
        for length in lengths
    ]
    bits, first_row = np.repeat(bits, lengths).astype(key_type), np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    sorted_values = [np.sort(x.T) for x in matrices]
    ranks = np.hstack(
        [
            np.array([*map(np.searchsorted, sorted_x, x.T)])
            for sorted_x, x in zip(sorted_values, matrices)
        ]
    )
    rank_keys, sorted_values, target_offset = (
        ranks.astype(key_type) << bits,
        np.hstack(sorted_values),
        (1 << bits - 1).astype(np.int64),
    )
    row_keys, row_targets, cached_y = np.empty_like(rank_keys), None, None
    # Every boosting round starts from complete series, so cache their sort order for each feature.
    index_type, series_lengths = np.min_scalar_type(len(first_row)), np.repeat(
        lengths, lengths
    )
    presorted_rows = (ranks + first_row).argsort().astype(index_type)
    presorted_ranks = np.take_along_axis(ranks, presorted_rows, axis=1).astype(
        index_type
    )
    # Lookup tables indexed by a child's row count; a child smaller than min_leaf invalidates the gain.
    row_counts = np.arange(max(lengths) + 1)
    weight = np.maximum(row_counts, 1) + ridge
    inverse_weight = np.where(row_counts >= min_leaf, 1 / weight, -1.0)
    # Tie-breakers are indexed by the node's own target sum, so other trees in the batch can't affect its ties.
    tie_breakers = rng.random((1021, n_features))

    def sort_by_feature(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        """Return each node's ranks in ascending order per feature, and the corresponding shifted targets."""
        series_starts = first_row[rows[starts]]
        positions = np.arange(len(rows))
        if (series_lengths[series_starts] == sizes).all() and (
            rows == positions + (series_starts - starts).repeat(sizes)
        ).all():
            spans = list(map(slice, series_starts, series_starts + sizes))
            keys, order = (
                np.hstack([cached[:, span] for span in spans])
                for cached in (presorted_ranks, presorted_rows)
            )
            return keys.astype(key_type), take_unchecked(row_targets, order)
        keys = take_unchecked(row_keys, rows, axis=1)
        target_bits = bits[series_starts].repeat(sizes)
        _sort_nodes(keys, sizes)
        shifted_targets = (keys & (1 << target_bits) - 1).astype(np.uint32, copy=False)
        keys >>= target_bits
        return keys, shifted_targets

    def find_best_splits(rows: np.ndarray, sizes: np.ndarray, totals: np.ndarray):
        """Return the feature, the ranks on either side of the split, and the gain for each node in a block."""
        starts = sizes.cumsum() - sizes
        (keys, shifted_targets), node_offset = (
            sort_by_feature(rows, starts, sizes),
            target_offset[rows[starts]],
        )

        # The gain scales with the squared deviation of the left child's sum from its proportional share of the total.
        n_left = np.arange(1, len(rows) + 1) - starts.repeat(sizes)
        sums = totals + node_offset * sizes
        expected_sum = (
            (totals / (sizes + 2 * ridge)).repeat(sizes) * weight[n_left]
        ).astype(np.int64)
        deviation = shifted_targets.cumsum(axis=1, dtype=np.uint32)
        deviation -= (
            expected_sum
            + node_offset.repeat(sizes) * n_left
            + (sums.cumsum() - sums).repeat(sizes)
        ).astype("u4")
        np.abs(deviation.view(np.int32), out=deviation.view(np.int32))
        # Mask splits between equal values: their rank difference is zero, whereas any other difference wraps around.
        np.subtract(
            keys.ravel()[:-1], keys.ravel()[1:], out=shifted_targets.ravel()[:-1]
        )
        np.minimum(deviation, shifted_targets, out=deviation)

        n_right = sizes.repeat(sizes) - n_left
        gains = np.square(np.maximum.reduce(deviation), dtype=float) * (
            inverse_weight[n_left] + inverse_weight[n_right]
        )
        gain = np.maximum.reduceat(gains, starts)
        (best_positions,) = (gains == gain.repeat(sizes)).nonzero()
        split_index = best_positions[best_positions.searchsorted(starts)]
        feature = (
            deviation.T[split_index]
            + take_unchecked(tie_breakers, totals % len(tie_breakers), axis=0)
        ).argmax(axis=1)
        return feature, keys[feature, split_index], keys[feature, split_index + 1], gain

    def split(y: np.ndarray, level: TreeLevel):
        nonlocal row_targets, cached_y
        if y is not cached_y:
            row_targets, cached_y = (y + target_offset).astype(np.uint32), y
            np.bitwise_or(rank_keys, row_targets, out=row_keys)
        totals, series_starts = (
            np.add.reduceat(level.target, level.starts, dtype=np.int64),
            first_row[level.rows[level.starts]],
        )
        order = np.lexsort((level.sizes, series_starts))
        sizes = level.sizes[order]
        offsets = np.append(0, sizes.cumsum())
        rows = take_unchecked(
            level.rows,
            (level.starts[order] - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1]),
        )
        block_bounds = [
            0,
            *np.flatnonzero(np.diff(offsets[:-1] * n_features // SEARCH_CELLS)) + 1,
            len(sizes),
        ]
        results = [
            find_best_splits(
                rows[offsets[a] : offsets[b]], sizes[a:b], totals[order[a:b]]
            )
            for a, b in pairwise(block_bounds)
        ]
        inverse_order = order.argsort()
        feature, lower_rank, upper_rank, gain = (
            np.concatenate(part)[inverse_order] for part in zip(*results)
        )
        threshold = (
            sorted_values[feature, series_starts + lower_rank.astype(int)]
            + sorted_values[feature, series_starts + upper_rank.astype(int)]
        ) / 2
        if ridge:
            gain -= (
                totals**2.0
                * ridge
                / ((level.sizes + ridge) * (level.sizes + 2 * ridge))
            )
        return feature, threshold, gain

    return split


def make_random_splitter(x: np.ndarray, rng: np.random.Generator) -> Splitter:
    """Return a splitter that samples one threshold per feature and picks the largest squared error reduction.

    The values in ``x`` must be exactly representable as float32.
    """
    x_float32 = x.astype(np.float32)

    def find_best_splits(rows: np.ndarray, weights: np.ndarray, size: np.ndarray):
        """Return the feature, threshold and gain for each node in a block padded to a common size."""
        values = take_unchecked(x_float32, rows, axis=0)
        low = np.minimum.reduce(values)
        high = np.maximum.reduce(values)
        draws = rng.random(low.shape, dtype=np.float32)
        thresholds = low + (high - low) * draws
        np.copyto(values, (values <= thresholds).view(np.uint8))
        n_left, left_sum = np.ascontiguousarray(
            (weights @ values.transpose(1, 0, 2)).transpose(1, 0, 2)
        )
        size_product = n_left * (size[:, None].astype(np.float32) - n_left)
        # In small nodes many features give the same split; another feature's random draw breaks ties without bias.
        tie_breakers = np.concatenate([draws[:, -1:], draws[:, :-1]], axis=1)
        gains = (
            (left_sum**2 + 1)
            / np.maximum(size_product, 1)
            * (size_product > 0)
            * (1 + 1e-4 * tie_breakers)
        )
        best = np.arange(len(size)), gains.argmax(axis=1)
        return best[1], thresholds[best], gains[best]

    def split(_: np.ndarray, level: TreeLevel):
        rows, target, starts, sizes = level
        centred = (
            target
            - (np.add.reduceat(target, starts, dtype=float) / sizes).repeat(sizes)
        ).astype(np.float32)
        feature = np.empty(len(sizes), int)
        threshold = np.empty(len(sizes))
        gain = np.empty(len(sizes))
        # Bucket nodes by size and pad them into (row, node, feature) blocks for fast reductions.
        size_buckets = np.ceil(1.5 * np.log2(sizes))
        for bucket in np.unique(size_buckets):
            (nodes,) = (size_buckets == bucket).nonzero()
            size = sizes[nodes]
            offset = np.arange(sizes[nodes].max())[:, None]
            positions = starts[nodes] + np.minimum(offset, size - 1)
            mask = (offset < size).astype(np.float32)
            node_rows = take_unchecked(rows, positions)
            weights = np.stack(
                [mask.T, (mask * take_unchecked(centred, positions)).T], axis=1
            )
            for batch in blocks(len(nodes), len(offset) * x.shape[1], 2 * SEARCH_CELLS):
                block = nodes[batch]
                feature[block], threshold[block], gain[block] = find_best_splits(
                    node_rows[:, batch], weights[batch], size[batch]
                )
        return feature, threshold, gain

    return split


def make_isolation_splitter(x: np.ndarray, rng: np.random.Generator) -> Splitter:
    """Return a splitter that picks a random non-constant feature and a random threshold."""

    def split(_: np.ndarray, level: TreeLevel):
        low, high = (
            ufunc.reduceat(x[level.rows], level.starts)
            for ufunc in (np.minimum, np.maximum)
        )
        feature = ((high > low) + rng.random(low.shape)).argmax(axis=1)
        selected = np.arange(len(low)), feature
        value_range = high[selected] - low[selected]
        return (
            feature,
            low[selected] + value_range * rng.random(len(value_range)),
            value_range,
        )

    return split


def _quantize_targets(y: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale targets to integers for split search: sums are exact, so equally good splits tie and are picked at random."""
    max_abs = np.maximum.reduceat(np.abs(y), lengths.cumsum() - lengths)
    return np.rint(y * (2**30 / (lengths * max_abs + 1e-30)).repeat(lengths)).astype(
        np.int32
    )


def grow_trees(
    x: np.ndarray,
    targets: Sequence[np.ndarray],
    samples: Sequence[np.ndarray],
    splitter: Splitter,
    max_depth: int | None,
    min_leaf: int = 1,
    ridge: float = 0.0,
) -> tuple[Nodes, np.ndarray]:
    """Grow one tree per sample of the rows of ``x``; ``targets`` holds one target array per series.

    Also returns each row's leaf output, which is only meaningful if the samples don't overlap.
    """
    y, x_flat = np.concatenate(targets), x.ravel()
    quantized_y = _quantize_targets(y, np.array([len(part) for part in targets]))
    rows = np.concatenate(samples)
    sizes = np.array([len(sample) for sample in samples])
    fitted = np.zeros(len(y))
    outputs = []
    covers = []
    splits = []
    first_node = 0
    while len(sizes):
        starts = sizes.cumsum() - sizes
        target = quantized_y[rows]
        outputs.append(np.add.reduceat(y[rows], starts) / (sizes + ridge))
        covers.append(sizes)
        fitted[rows] = outputs[-1].repeat(sizes)
        if len(covers) - 1 == max_depth:
            break
        is_splittable = (
            np.maximum.reduceat(target, starts) > np.minimum.reduceat(target, starts)
        ) & (sizes >= 2 * min_leaf)
        nodes, first_node = first_node + is_splittable.nonzero()[0], first_node + len(
            sizes
        )
        if not len(nodes):
            break
        if len(nodes) < len(sizes):
            rows = rows[is_splittable.repeat(sizes)]
            sizes = sizes[is_splittable]
            starts = sizes.cumsum() - sizes
            target = quantized_y[rows]

        feature, threshold, gain = splitter(
            quantized_y, TreeLevel(rows, target, starts, sizes)
        )
        if not (has_gain := gain > 0).all():
            rows = rows[has_gain.repeat(sizes)]
            sizes = sizes[has_gain]
            nodes, feature, threshold, gain = (
                part[has_gain] for part in (nodes, feature, threshold, gain)
            )
        splits.append((nodes, feature, threshold, gain))
        goes_right = take_unchecked(
            x_flat, rows * x.shape[1] + feature.repeat(sizes)
        ) > threshold.repeat(sizes)
        # Use the smallest integer dtype so that the stable argsort can use radix sort.
        child = (
            np.arange(
                0, 2 * len(sizes), 2, dtype=np.min_scalar_type(2 * len(sizes))
            ).repeat(sizes)
            + goes_right
        )
        rows = rows[child.argsort(kind="stable")]
        sizes = np.bincount(child)

    depth = np.arange(len(covers)).repeat([len(level) for level in covers])
    feature, threshold, gain = (
        np.full(len(depth), LEAF),
        np.zeros(len(depth)),
        np.zeros(len(depth)),
    )
    if splits:
        nodes, *split_fields = map(np.concatenate, zip(*splits))
        feature[nodes], threshold[nodes], gain[nodes] = split_fields
    return (
        Nodes(
            depth,
            feature,
            threshold,
            np.concatenate(outputs),
            np.concatenate(covers),
            gain,
        ),
        fitted,
    )


def _find_node_roots(trees: Nodes) -> np.ndarray:
    """Return the root index of each node in a batch of trees."""
    levels = [np.flatnonzero(trees.depth == 0)]
    start = 0
    while width := len(levels[-1]):
        levels.append(
            levels[-1][trees.feature[start : start + width] != LEAF].repeat(2)
        )
        start += width
    return np.concatenate(levels)


def _select_nodes(trees: Nodes, selector: np.ndarray) -> Nodes:
    return Nodes(*(field[selector] for field in trees))


def prune_best_first(tree: Nodes, max_leaves: int) -> Nodes:
    """Prune a tree to ``max_leaves`` leaves, keeping the splits that best-first growth by gain would make."""
    left = Forest.of([tree]).left
    frontier = [(0.0, 0)]
    split_nodes = []
    retained_nodes = [0]
    while len(split_nodes) < max_leaves - 1:
        split_nodes.append(heapq.heappop(frontier)[1])
        for child in (left[split_nodes[-1]], left[split_nodes[-1]] + 1):
            retained_nodes.append(child)
            if tree.feature[child] != LEAF:
                heapq.heappush(frontier, (-tree.gain[child], child))
    feature = np.where(np.isin(np.arange(len(left)), split_nodes), tree.feature, LEAF)
    return Nodes(
        *(field[sorted(retained_nodes)] for field in tree._replace(feature=feature))
    )


def fit_forest(
    x: np.ndarray, y: np.ndarray, settings: ForestSettings, seed: int
) -> Forest:
    """Fit an averaging ensemble: a random forest or extremely randomised trees."""
    rng, n_rows = np.random.default_rng(seed), len(y)
    splitter = (
        make_random_splitter(x, rng)
        if settings.random_thresholds
        else make_best_splitter([x], rng)
    )
    tree_batches = []
    for batch in blocks(settings.trees, n_rows, FOREST_BATCH_ROWS):
        n_trees = len(range(settings.trees)[batch])
        samples = (
            rng.integers(n_rows, size=(n_trees, n_rows))
            if settings.bootstrap
            else [np.arange(n_rows)] * n_trees
        )
        nodes, _ = grow_trees(x, [y - y.mean()], samples, splitter, settings.max_depth)
        tree_batches.append(
            nodes._replace(output=(nodes.output + y.mean()) / settings.trees)
        )
    return Forest.of(tree_batches)


def fit_boosting(
    series: Sequence[tuple[np.ndarray, np.ndarray]],
    settings: BoostingSettings,
    seed: int,
) -> list[Forest]:
    """Fit one squared-error gradient boosting model per ``(x, y)`` pair, initialised with the training mean.

    Boosting rounds are sequential, so training is vectorised across series instead.
    Each model is identical to one fitted on its series alone.
    """
    matrices, targets = zip(*series)
    x = np.vstack(matrices)
    boundaries = np.cumsum([len(y) for y in targets])[:-1]
    spans = np.split(np.arange(len(x)), boundaries)
    # A tree's depth is bounded by its number of leaves.
    max_depth = settings.max_depth or settings.max_leaves
    regularization = (settings.min_leaf_rows, settings.ridge)
    splitter = make_best_splitter(
        matrices, np.random.default_rng(seed), *regularization
    )
    means, fitted = grow_trees(x, targets, spans, splitter, max_depth=0)
    active_series, residuals = np.arange(len(series)), np.concatenate(targets) - fitted
    tree_batches = [means]
    series_id_batches = [active_series]
    series_residuals = np.split(residuals, boundaries)
    for _ in range(settings.rounds):
        trees, fitted = grow_trees(
            x,
            series_residuals,
            [spans[i] for i in active_series],
            splitter,
            max_depth,
            *regularization,
        )
        root = _find_node_roots(trees)
        node_counts = np.bincount(root)
        needs_pruning = node_counts >= 2 * (settings.max_leaves or np.inf)
        keep_unpruned = ((node_counts > 1) & ~needs_pruning)[root]
        round_trees = [
            (_select_nodes(trees, keep_unpruned), active_series[root[keep_unpruned]])
        ]
        for tree_index in np.flatnonzero(needs_pruning):
            tree, span = (
                prune_best_first(
                    _select_nodes(trees, root == tree_index), settings.max_leaves
                ),
                spans[active_series[tree_index]],
            )
            fitted[span] = Forest.of([tree]).predict(x[span])
            round_trees.append(
                (tree, active_series[tree_index].repeat(len(tree.feature)))
            )
        tree_batches += [
            tree._replace(output=tree.output * settings.learning_rate)
            for tree, _ in round_trees
        ]
        series_id_batches += [series_ids for _, series_ids in round_trees]
        residuals -= fitted * settings.learning_rate
        # Stop early for any series whose root couldn't be split.
        if not len(active_series := active_series[node_counts > 1]):
            break
    nodes = Nodes(*map(np.concatenate, zip(*tree_batches)))
    series_ids = np.concatenate(series_id_batches)
    indices_by_series = np.split(
        series_ids.argsort(kind="stable"), np.bincount(series_ids).cumsum()[:-1]
    )
    return [Forest.of([_select_nodes(nodes, indices)]) for indices in indices_by_series]
