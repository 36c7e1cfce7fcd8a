"""K-d tree partitioning of feature space, and radius queries over its bounding boxes.

The same algorithm is used at two levels: on a sample, to partition the training rows across the
cluster, and within a task, to prune most of a partition's rows.

Neighbours are ordered by a (distance, id) *sort key*, encoded as a complex number.
"""

from dataclasses import dataclass

import numpy as np

from flowlens.operators.arrays import pairs_to_complex, positions_in_runs, run_starts
from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.neighbors.distances import DistanceMetric


@dataclass(frozen=True)
class SpatialPartition:
    """A k-d tree in which node `i` of `splits` holds points `order[start[i] : start[i] + size[i]]`.

    Input order is preserved within each leaf.
    """

    splits: AxisSplits
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray


def cut_space(
    x: np.ndarray, leaf_rows: int, metric: DistanceMetric
) -> SpatialPartition:
    """Build a k-d tree with at most `leaf_rows` points per leaf.

    Each node is split at the mean of its highest-variance feature. Unlike the median, the mean
    keeps equal values together and quickly isolates the long tails of flow counts. A node of
    identical points is never split, so it may exceed `leaf_rows`.
    """
    with np.errstate(over="ignore"):
        scaled = metric.straighten(x)
    order = np.arange(x.shape[1])
    start = np.array([0])
    size = np.array([len(order)])
    levels = []
    while len(size):
        axis = np.full(len(size), LEAF)
        threshold = np.zeros(len(size))
        levels.append((axis, threshold, start, size))
        to_split = np.flatnonzero(size > leaf_rows)
        if not len(to_split):
            break
        positions = np.repeat(start[to_split], size[to_split]) + positions_in_runs(
            size[to_split]
        )
        rows = order[positions]
        node = np.repeat(to_split, size[to_split])
        axis[to_split], threshold[to_split] = _find_widest_features(
            x, scaled, rows, size[to_split], metric
        )
        is_right = x[axis[node], rows] > threshold[node]
        order[positions] = rows[np.argsort(2 * node + is_right, kind="stable")]
        n_left = size - np.bincount(node[is_right], minlength=len(size))
        is_internal = axis != LEAF
        start = np.column_stack([start, start + n_left])[is_internal].ravel()
        size = np.column_stack([n_left, size - n_left])[is_internal].ravel()
    axis, threshold, start, size = map(np.concatenate, zip(*levels, strict=True))
    return SpatialPartition(
        AxisSplits.breadth_first(axis, threshold), order, start, size
    )


def _find_widest_features(
    x, scaled, rows, sizes, metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-variance feature and split threshold.

    Features are processed one at a time to avoid copying the full matrix.
    """
    starts = run_starts(sizes)
    node = np.arange(len(sizes))
    low, high, mean, sum_sq = np.empty((4, len(x), len(sizes)))
    with np.errstate(over="ignore", invalid="ignore"):
        for axis in range(len(x)):
            values = x[axis].take(rows)
            low[axis], high[axis] = (
                f.reduceat(values, starts) for f in (np.minimum, np.maximum)
            )
            values = values if scaled is x else scaled[axis].take(rows)
            mean[axis] = np.add.reduceat(values, starts) / sizes
            sum_sq[axis] = np.add.reduceat(
                np.square(values - mean[axis].repeat(sizes)), starts
            )
        axis = np.where(low < high, sum_sq, -1).argmax(axis=0)
        split_value = metric.bend(mean[axis, node])
    low, high = low[axis, node], high[axis, node]
    threshold = np.fmin(np.fmax(split_value, low), np.nextafter(high, -np.inf))
    return np.where(low < high, axis, LEAF), threshold


def box_distances(
    x: np.ndarray,
    point_idx: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    box_idx: np.ndarray,
    metric: DistanceMetric,
) -> np.ndarray:
    """Return a lower bound on the reduced distance (sum of terms) for each (point, box) pair."""
    bounds = np.zeros(len(point_idx))
    for values, lows, highs in zip(x, low, high, strict=True):
        value = values.take(point_idx)
        closest = lows.take(box_idx)
        np.minimum(
            np.maximum(closest, value, out=closest), highs.take(box_idx), out=closest
        )
        bounds += metric.term(value, closest)
    return bounds * metric.safety


@dataclass(frozen=True)
class Boxes:
    """The bounding box and minimum point id of each node in `splits`.

    `low` and `high` have shape (n_features, n_nodes). `first_id` is infinity for an empty node.
    """

    splits: AxisSplits
    low: np.ndarray
    high: np.ndarray
    first_id: np.ndarray

    @classmethod
    def around(
        cls,
        splits: AxisSplits,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        first_id: np.ndarray,
    ) -> "Boxes":
        """Build bounding boxes by propagating the bounds of `leaves` to their ancestors."""
        minima = np.full((2 * len(low) + 1, len(splits.axis)), np.inf)
        minima[:, leaves] = np.vstack([low, -high, first_id])
        levels, level = [], np.array([0])
        while len(level := level[splits.axis[level] != LEAF]):
            levels.append(level)
            level = np.concatenate([splits.left[level], splits.left[level] + 1])
        for level in reversed(levels):
            left = splits.left[level]
            minima[:, level] = np.minimum(minima[:, left], minima[:, left + 1])
        return cls(splits, minima[: len(low)], -minima[len(low) : -1], minima[-1])

    def within(
        self, x: np.ndarray, radius: np.ndarray, metric: DistanceMetric
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, leaf, lower bound) arrays for the leaves within each point's `radius`.

        Both the lower bounds and `radius` are sort keys, and the comparison is inclusive.
        """
        point_idx = np.arange(len(radius))
        node = np.zeros(len(radius), np.int64)
        matches = []
        while len(point_idx):
            min_distance = box_distances(
                x, point_idx, self.low, self.high, node, metric
            )
            bound = pairs_to_complex(min_distance, self.first_id[node])
            in_range = (bound <= radius[point_idx]) & (bound.imag < np.inf)
            is_leaf = self.splits.axis[node] == LEAF
            is_match = in_range & is_leaf
            to_expand = in_range & ~is_leaf
            matches.append((point_idx[is_match], node[is_match], bound[is_match]))
            point_idx = point_idx[to_expand].repeat(2)
            node = np.add.outer(self.splits.left[node[to_expand]], [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches, strict=True)))
