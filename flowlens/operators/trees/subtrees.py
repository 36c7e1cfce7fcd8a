"""In-memory subtree training for nodes small enough to fit in one Spark task.

Nodes are grown together, one level at a time. Each feature keeps an *entry* for every row, sorted
by node and value, so a level costs a few array passes regardless of its node count. An entry packs
the value's rank, the class and the row index into one integer, so those passes avoid row lookups.

Impurity is strictly concave as rows of one class move across the split, so the best split never
lies inside a *run* of one class (Fayyad and Irani, 1992). Only run boundaries are scored.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from flowlens.operators.arrays import run_starts
from flowlens.operators.axis_splits import LEAF
from flowlens.operators.trees.blocks import TrainingChunk
from flowlens.operators.trees.cells import to_sortable_bits
from flowlens.operators.trees.gini import exact_impurity, midpoint
from flowlens.operators.trees.nodes import DIRECTIONS, NodeArrays, StoppingCriteria

# Maximum total weight per task for which all sums of squared counts are exact in doubles.
MAX_WEIGHT = 1 << 26
# Maximum number of rows that a packed entry can index.
MAX_ROWS = 1 << 23
# Distinct scores for n rows have a relative difference of at least 16 / n**5, so near ties are
# exact ties up to this row count.
CLOSE_MEANS_EQUAL = 1000
# Scores within this ratio of the best may differ only by rounding error.
_NEAR_TIE_RATIO = 1 - 2e-15
# Features are processed in groups of about this many entries to fit in the CPU cache.
_ENTRIES_AT_ONCE = 1 << 16

_CLASS_SHIFT, _RANK_SHIFT = 23, 39
_ROW_BITS = MAX_ROWS - 1
_CLASS_BITS = (1 << _RANK_SHIFT) - MAX_ROWS
_FINISHED = len(DIRECTIONS)


class _SplitCandidates(NamedTuple):
    """Candidate splits. Each splits node `owner` on feature `axis` after entry index `place`."""

    axis: np.ndarray
    place: np.ndarray
    owner: np.ndarray
    score: np.ndarray


def grow_subtrees(
    chunk: TrainingChunk, trees: np.ndarray, paths: np.ndarray, stop: StoppingCriteria
) -> NodeArrays:
    """Grow the subtrees rooted at `(trees[i], paths[i])` and return all nodes, including roots.

    Each row belongs to exactly one root.
    """
    root_ids, node = np.unique(chunk.root, return_inverse=True)
    levels = _levels(chunk, node, trees[root_ids], paths[root_ids], stop)
    return NodeArrays(*map(np.concatenate, zip(*levels, strict=True)))


def _levels(
    chunk: TrainingChunk,
    node: np.ndarray,
    trees: np.ndarray,
    paths: np.ndarray,
    stop: StoppingCriteria,
) -> Iterator[NodeArrays]:
    n_classes = int(chunk.y.max()) + 1
    rows = np.arange(len(node))
    depths = np.array([len(path) - 1 for path in paths])
    entries = _build_sorted_entries(chunk, node)
    side = np.zeros(len(node), np.uint8)
    while len(paths):
        keys, counts = _sum_weights_by_key(
            node * n_classes + chunk.y.take(rows), chunk.weight.take(rows)
        )
        classes_per_node = np.bincount(keys // n_classes)
        n_rows, n_majority = (
            f.reduceat(counts, run_starts(classes_per_node))
            for f in (np.add, np.maximum)
        )
        can_split = stop.allows(depths, n_rows - n_majority)
        axis = np.full(len(paths), LEAF)
        threshold = np.zeros(len(paths))
        if can_split.any():
            side[rows[~can_split.take(node)]] = _FINISHED
            sizes = np.bincount(node)[can_split]
            entries = _partition_entries(entries, side, sizes.sum())
            axis[can_split], threshold[can_split] = _find_best_splits(
                chunk, entries, sizes, n_rows[can_split]
            )
        yield NodeArrays(
            trees, paths, axis, threshold, classes_per_node, keys % n_classes, counts
        )

        # Order the next level with all left children first, then all right children.
        is_internal = axis != LEAF
        is_active = is_internal.take(node)
        side[rows[~is_active]] = _FINISHED
        rows, node = rows[is_active], node[is_active]
        side[rows] = is_right = _values(chunk, axis.take(node), rows) > threshold.take(
            node
        )
        node = (np.cumsum(is_internal) - 1).take(node) + is_right * is_internal.sum()
        trees = np.tile(trees[is_internal], 2)
        depths = np.tile(depths[is_internal], 2) + 1
        paths = np.concatenate(
            [paths[is_internal] + direction for direction in DIRECTIONS]
        )


def _values(chunk: TrainingChunk, axis: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the value of feature `axis[i]` for each `rows[i]`, as a double."""
    values = np.empty(len(rows))
    axis = axis.astype(np.min_scalar_type(len(chunk.x)))
    for feature_idx, feature_values in enumerate(chunk.x):
        positions = np.flatnonzero(axis == feature_idx)
        values[positions] = feature_values.take(rows.take(positions))
    return values


def _sum_weights_by_key(
    keys: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their total weights, avoiding a sort for small key ranges."""
    if keys.max() > 4 * len(keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, weight).astype(np.int64)
    totals = np.bincount(keys, weight)
    return np.flatnonzero(totals > 0), totals[totals > 0].astype(np.int64)


def _build_sorted_entries(chunk: TrainingChunk, node: np.ndarray) -> np.ndarray:
    # Order equal values by class to reduce the number of runs.
    entries = np.empty((len(chunk.x), len(node)), np.int64)
    class_order = chunk.y.argsort(kind="stable")
    node = node.take(class_order).astype(np.min_scalar_type(node.max()))
    unranked = (
        chunk.y.take(class_order).astype(np.int64) << _CLASS_SHIFT
    ) | class_order
    for axis, unsorted in enumerate(chunk.x):
        order = _stable_argsort(
            values := unsorted.take(class_order).astype(np.float64, copy=False)
        )
        sorted_values = values.take(order)
        ranked = unranked.take(order)
        ranked[1:] |= np.cumsum(sorted_values[:-1] < sorted_values[1:]) << _RANK_SHIFT
        entries[axis] = ranked.take(node.take(order).argsort(kind="stable"))
    return entries


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using a fast presort on the high bits to nearly sort the input."""
    order = (
        np.sort(to_sortable_bits(values) & ~_ROW_BITS | np.arange(len(values)))
        & _ROW_BITS
    )
    return order.take(values.take(order).argsort(kind="stable"))


def _iter_feature_groups(entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    step = max(1, _ENTRIES_AT_ONCE // entries.shape[1])
    return (
        (start, entries[start : start + step]) for start in range(0, len(entries), step)
    )


def _partition_entries(
    entries: np.ndarray, side: np.ndarray, n_active: int
) -> np.ndarray:
    """Partition entries in place into left rows followed by right rows, dropping finished rows."""
    for _, group in _iter_feature_groups(entries):
        flat = group.ravel()
        sides = side.take(flat & _ROW_BITS)
        left, right = (
            flat.compress(sides == branch).reshape(len(group), -1) for branch in (0, 1)
        )
        group[:, : left.shape[1]], group[:, left.shape[1] : n_active] = left, right
    return entries[:, :n_active]


def _find_best_splits(
    chunk: TrainingChunk, entries: np.ndarray, sizes: np.ndarray, n_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split axis and threshold for each node.

    Node `i` has `sizes[i]` entries. Its axis is `LEAF` if all its features are constant.
    """
    starts = run_starts(sizes)
    best_scores = np.zeros(len(sizes))
    weight = chunk.weight if n_rows.sum() > sizes.sum() else None
    group_results = [
        _find_top_candidates(*group, sizes, weight, best_scores)
        for group in _iter_feature_groups(entries)
    ]
    candidates = _SplitCandidates(
        *map(np.concatenate, zip(*group_results, strict=True))
    )
    is_near_tie = candidates.score > best_scores[candidates.owner] * _NEAR_TIE_RATIO
    near_ties = _SplitCandidates(*(column[is_near_tie] for column in candidates))
    splittable, best_idx, n_ties = np.unique(
        near_ties.owner, return_index=True, return_counts=True
    )

    def count_by_class(
        axis: int, start: int, end: int, n_classes: int = 0
    ) -> np.ndarray:
        rows = entries[axis, start:end] & _ROW_BITS
        return np.bincount(chunk.y.take(rows), chunk.weight.take(rows), n_classes)

    def break_tie(node: int) -> int:
        start = starts[node]
        end = starts[node] + sizes[node]
        total_counts = count_by_class(0, start, end)

        def compute_impurity(candidate: int) -> Fraction:
            cut = near_ties.place[candidate] + 1
            smaller_side = (start, cut) if cut - start < end - cut else (cut, end)
            counts = count_by_class(
                near_ties.axis[candidate], *smaller_side, len(total_counts)
            )
            return exact_impurity(counts) + exact_impurity(total_counts - counts)

        return min(np.flatnonzero(near_ties.owner == node), key=compute_impurity)

    for i in np.flatnonzero((n_ties > 1) & (n_rows[splittable] > CLOSE_MEANS_EQUAL)):
        best_idx[i] = break_tie(splittable[i])

    axis = np.full(len(sizes), LEAF)
    threshold = np.zeros(len(sizes))
    best_axis = near_ties.axis[best_idx]
    best_pos = near_ties.place[best_idx]
    bounds = (
        _values(chunk, best_axis, entries[best_axis, pos] & _ROW_BITS)
        for pos in (best_pos, best_pos + 1)
    )
    axis[splittable], threshold[splittable] = best_axis, midpoint(*bounds)
    return axis, threshold


def _find_top_candidates(
    first_axis: int,
    group: np.ndarray,
    sizes: np.ndarray,
    weight: np.ndarray | None,
    best_scores: np.ndarray,
) -> _SplitCandidates:
    """Score the feature group starting at `first_axis` and return splits near each node's best.

    Updates `best_scores` in place.
    """
    flat = group.ravel()
    node_ends = np.cumsum(np.tile(sizes, len(group))) - 1
    run_ends, can_split = _runs(flat, node_ends)
    cum_weight = run_ends + 1
    if weight is not None:
        cum_weight = (
            np.cumsum(weight.take(flat & _ROW_BITS)).take(run_ends).astype(np.int64)
        )
    n_runs = _invert_cumsum(np.searchsorted(run_ends, node_ends) + 1)
    scores = _score_splits(
        (flat.take(run_ends) >> _CLASS_SHIFT).astype(np.uint16), cum_weight, n_runs
    )
    scores *= can_split
    max_scores = np.maximum.reduceat(scores, run_starts(n_runs)).reshape(len(group), -1)
    np.maximum(best_scores, max_scores.max(axis=0), out=best_scores)
    top_idx = np.flatnonzero(
        scores > np.tile(best_scores * _NEAR_TIE_RATIO, len(group)).repeat(n_runs)
    )
    axis, pos = np.divmod(run_ends[top_idx], group.shape[1])
    return _SplitCandidates(
        first_axis + axis, pos, np.searchsorted(node_ends, pos), scores[top_idx]
    )


def _runs(entries: np.ndarray, node_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last index of each run and whether a split can follow it.

    `node_ends` holds the last index of each node. Tied values may hide a class change, so runs
    also end on both sides of a group of ties.
    """
    changed_bits = entries[:-1] ^ entries[1:]
    rank_increases = np.ones(len(entries) + 2, bool)
    np.greater_equal(changed_bits, 1 << _RANK_SHIFT, out=rank_increases[1:-2])
    can_split = rank_increases[1:-1]
    is_end = can_split & ~(rank_increases[:-2] & rank_increases[2:])
    changed_bits &= _CLASS_BITS
    is_end[:-1] |= changed_bits != 0
    is_end[node_ends], can_split[node_ends] = True, False
    run_ends = np.flatnonzero(is_end)
    return run_ends, can_split.take(run_ends)


def _score_splits(
    y: np.ndarray, cum_weight: np.ndarray, n_runs: np.ndarray
) -> np.ndarray:
    """Score a split after each run as row count minus impurity, given cumulative run weights.

    When a run moves from the right side to the left, only its own class changes each side's sum of
    squared counts. Cumulative sums of those deltas cost the same for any number of classes.
    """
    node_ends = np.cumsum(n_runs) - 1
    weight, (n_left, n_right) = _invert_cumsum(cum_weight), _left_right_sums(
        cum_weight, node_ends
    )
    if y.max() <= 1:
        left, right = _left_right_sums(np.cumsum(weight * y), node_ends)
        left_sum_sq = left**2 + (n_left - left) ** 2
        right_sum_sq = right**2 + (n_right - right) ** 2
    else:
        class_order = y.astype(np.min_scalar_type(y.max())).argsort(kind="stable")
        key = ((np.arange(len(n_runs)) << 16).repeat(n_runs) | y).take(class_order)
        weight = weight.take(class_order)
        class_ends = np.flatnonzero(np.append(key[:-1] != key[1:], True))
        left, right = _left_right_sums(np.cumsum(weight), class_ends)
        left_delta, right_delta = np.empty((2, len(y)), np.int64)
        left_delta[class_order] = weight * (2 * left - weight)
        right_delta[class_order] = weight * (2 * right + weight)
        left_sum_sq = _segment_prefix_sums(np.cumsum(left_delta), node_ends)
        right_sum_sq = _segment_suffix_sums(np.cumsum(right_delta), node_ends)
    return left_sum_sq / n_left + right_sum_sq / np.maximum(n_right, 1)


def _left_right_sums(
    cumsum: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _segment_prefix_sums(cumsum, ends), _segment_suffix_sums(cumsum, ends)


def _segment_prefix_sums(cumsum: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert a cumulative sum to inclusive prefix sums within segments ending at `ends`."""
    end_sums = cumsum.take(ends)
    return cumsum - (end_sums - _invert_cumsum(end_sums)).repeat(
        _invert_cumsum(ends + 1)
    )


def _segment_suffix_sums(cumsum: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert a cumulative sum to exclusive suffix sums within segments ending at `ends`."""
    return cumsum.take(ends).repeat(_invert_cumsum(ends + 1)) - cumsum


def _invert_cumsum(cumsum: np.ndarray) -> np.ndarray:
    """Recover the individual terms of a cumulative sum."""
    diffs = cumsum.copy()
    diffs[1:] -= cumsum[:-1]
    return diffs
