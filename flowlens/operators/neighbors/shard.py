"""Task-local k-nearest-neighbour search over the training rows of one shard."""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.format import (
    header_data_from_array_1_0,
    read_array_header_1_0,
    read_magic,
    write_array_header_1_0,
)
from numpy.lib.stride_tricks import sliding_window_view

from flowlens.operators.arrays import pairs_to_complex, positions_in_runs
from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.neighbors.boxes import Boxes, SpatialPartition, cut_space
from flowlens.operators.neighbors.distances import DistanceMetric

NO_NEIGHBOR = complex(np.inf, np.inf)

_LEAF_ROWS = 32
_QUERY_BATCH_SIZE = 512
_LEAF_BATCH_SIZE = 2048
# The query batch size shrinks when a batch yields more than this many (query, leaf) pairs.
_PAIR_BATCH_SIZE = 60_000


@dataclass(frozen=True)
class SearchParams:
    """k-NN search parameters. A box is pruned if its lower bound exceeds the current k-th distance
    divided by `1 + epsilon`, so no distance exceeds the true one by more than that factor.
    """

    k: int
    metric: DistanceMetric
    epsilon: float = 0.0

    def is_worth_a_look(self, bound: np.ndarray, radius: np.ndarray) -> np.ndarray:
        return bound * (1 + self.epsilon) ** self.metric.power <= radius

    @property
    def leaf_rows(self) -> int:
        return max(_LEAF_ROWS, self.k)


class Shard:
    """A k-d tree over points with ascending `ids`. Sort keys break ties by position in `ids`.

    `x` stores the points in leaf order, padded with `leaf_rows` copies of the last point.
    """

    def __init__(
        self,
        params: SearchParams,
        ids: np.ndarray,
        x: np.ndarray,
        tree: SpatialPartition,
        boxes: Boxes,
    ):
        self.search = params
        self.ids = ids
        self.x = x
        self.cut = tree
        self.boxes = boxes
        self.k, self.metric = params.k, params.metric

    @classmethod
    def build(cls, params: SearchParams, ids: np.ndarray, x: np.ndarray) -> "Shard":
        tree = cut_space(x, params.leaf_rows, params.metric)
        x = x.take(np.pad(tree.order, (0, params.leaf_rows), "edge"), axis=1)
        leaves = np.flatnonzero(tree.splits.axis == LEAF)
        leaves = leaves[np.argsort(tree.start[leaves])]
        low, high = (
            f.reduceat(x, tree.start[leaves], axis=1) for f in (np.minimum, np.maximum)
        )
        boxes = Boxes.around(
            tree.splits, leaves, low, high, tree.order[tree.start[leaves]]
        )
        return cls(params, ids, x, tree, boxes)

    def to_bytes(self) -> bytes:
        """Serialize the arrays consecutively in NumPy's `.npy` format, copying each only once."""
        tree, boxes, parts = self.cut, self.boxes, []
        arrays = [self.ids, self.x, tree.splits.axis, tree.splits.threshold]
        arrays += [
            tree.order,
            tree.start,
            tree.size,
            boxes.low,
            boxes.high,
            boxes.first_id,
        ]
        for array in map(np.ascontiguousarray, arrays):
            write_array_header_1_0(
                header := io.BytesIO(), header_data_from_array_1_0(array)
            )
            parts += [header.getvalue(), array]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, params: SearchParams, data: bytes | pa.Buffer) -> "Shard":
        """Deserialize a shard whose arrays are zero-copy views of `data`."""
        reader = pa.BufferReader(data)

        def read_array() -> np.ndarray:
            read_magic(reader)
            shape, _, dtype = read_array_header_1_0(reader)
            buffer = reader.read_buffer(math.prod(shape) * dtype.itemsize)
            return np.frombuffer(buffer, dtype).reshape(shape)

        def read_arrays(count: int) -> list[np.ndarray]:
            return [read_array() for _ in range(count)]

        (ids, x), splits = read_arrays(2), AxisSplits.breadth_first(*read_arrays(2))
        return cls(
            params,
            ids,
            x,
            SpatialPartition(splits, *read_arrays(3)),
            Boxes(splits, *read_arrays(3)),
        )

    def outline(self, n_boxes: int) -> np.ndarray:
        """Return (low, high) bounds of boxes covering all points, shape (2, n_features, n_boxes)."""
        splits = self.cut.splits
        internal = np.flatnonzero(self.cut.splits.axis != LEAF)
        expanded = internal[
            np.argsort(-self.cut.size[internal], kind="stable")[: n_boxes - 1]
        ]
        nodes = np.setdiff1d(
            [0, *splits.left[expanded], *splits.left[expanded] + 1], expanded
        )
        return np.array([self.boxes.low, self.boxes.high])[
            :, :, np.resize(nodes, n_boxes)
        ]

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the `k` smallest sort keys within `radius` for each query.

        Each row is sorted in ascending order and padded with `NO_NEIGHBOR`.
        """
        results, start, batch_size = [], 0, 16
        while start < queries.shape[1]:
            batch = slice(start, start := start + batch_size)
            limit = (
                self._first_guess(queries[:, batch])
                if radius is None
                else radius[batch].copy()
            )
            pairs = self.boxes.within(queries[:, batch], limit, self.metric)
            results.append(self._search(queries[:, batch], limit, pairs))
            target_size = batch_size * _PAIR_BATCH_SIZE // max(len(pairs[0]), 1)
            batch_size = min(max(target_size, 1), 2 * batch_size, _QUERY_BATCH_SIZE)
        return np.sort(np.concatenate(results), axis=1)

    def _first_guess(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's initial radius: the k-th sort key of points stored near its leaf."""
        tree, n_points = self.cut, len(self.cut.order)
        if n_points < self.k:
            return np.full(queries.shape[1], NO_NEIGHBOR)
        width = min(n_points, 3 * self.k + _LEAF_ROWS)
        leaf = tree.splits.descend(queries, np.zeros(queries.shape[1]))
        start = np.clip(
            tree.start[leaf] + (tree.size[leaf] - width) // 2, 0, n_points - width
        )
        positions = tree.order[start[:, None] + np.arange(width)]
        candidates = pairs_to_complex(self._distances(queries, start, width), positions)
        return np.partition(candidates, self.k - 1, axis=1)[:, self.k - 1]

    def _search(
        self, queries: np.ndarray, radius: np.ndarray, pairs: tuple
    ) -> np.ndarray:
        """Scan each query's candidate leaves in batches, nearest first, tightening `radius`."""
        top_k = np.full((len(radius), self.k), NO_NEIGHBOR)
        query, leaf, bound = pairs
        order = np.lexsort((bound.real, query))
        query = query[order]
        leaf = leaf[order]
        bound = bound[order]
        while len(query):
            n_leaves = np.bincount(query)
            # Approximate results depend on batch size, so keep it independent of the other queries.
            n_active = (
                _QUERY_BATCH_SIZE if self.search.epsilon else np.count_nonzero(n_leaves)
            )
            batch = positions_in_runs(n_leaves) < _LEAF_BATCH_SIZE // n_active
            active = query[batch]
            start = self.cut.start[leaf[batch]]
            size = self.cut.size[leaf[batch]]
            # Only a leaf of duplicate points can be larger, and only its first k can be neighbours.
            width = min(self.search.leaf_rows, size.max())
            distances = self._distances(queries.take(active, axis=1), start, width)
            in_leaf = np.arange(width) < size[:, None]
            pair, offset = np.nonzero(
                in_leaf & (distances <= radius.real[active, None])
            )
            keys = pairs_to_complex(
                distances[pair, offset], self.cut.order[start[pair] + offset]
            )
            in_range = keys <= radius[active[pair]]
            if in_range.any():
                updated, n_new = np.unique(active[pair[in_range]], return_counts=True)
                new_keys = np.full((len(updated), n_new.max()), NO_NEIGHBOR)
                new_keys[np.arange(n_new.max()) < n_new[:, None]] = keys[in_range]
                merged = np.hstack([top_k[updated], new_keys])
                top_k[updated] = np.partition(merged, self.k - 1, axis=1)[:, : self.k]
                radius[updated] = np.minimum(radius[updated], top_k[updated, -1])
            pending = ~batch & (bound <= radius[query])
            pending &= self.search.is_worth_a_look(bound.real, top_k.real[query, -1])
            query = query[pending]
            leaf = leaf[pending]
            bound = bound[pending]
        return top_k

    def _distances(
        self, queries: np.ndarray, start: np.ndarray, width: int
    ) -> np.ndarray:
        """Compute reduced distances from each query to the `width` points beginning at its `start`.

        Terms are summed in feature order so that equal distances are bitwise identical.
        """
        total = 0.0
        for values, windows in zip(
            queries, sliding_window_view(self.x, width, axis=1), strict=True
        ):
            total += self.metric.term(values[:, None], windows[start])
        return total
