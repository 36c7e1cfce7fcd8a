"""Axis-aligned binary partitions of feature space, stored as arrays for vectorized traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class AxisSplits:
    """Binary tree in which node `i` routes a point to `left[i]` if `point[axis[i]] <= threshold[i]`
    and to `left[i] + 1` otherwise. Leaves have `axis[i] == LEAF`."""

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def breadth_first(cls, axis: np.ndarray, threshold: np.ndarray) -> "AxisSplits":
        """Build from nodes in breadth-first order: roots first, then children in parent order."""
        is_internal = axis != LEAF
        n_roots = len(axis) - 2 * is_internal.sum()
        return cls(axis, threshold, n_roots + 2 * (np.cumsum(is_internal) - 1))

    @cached_property
    def leaf_numbers(self) -> np.ndarray:
        """Zero-based leaf index for each node; only meaningful for leaves."""
        return np.cumsum(self.axis == LEAF) - 1

    def descend(
        self, x: np.ndarray, start_nodes: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Route point `rows[i]` from `start_nodes[i]` to its leaf. `x` is (n_features, n_points)."""
        rows = np.arange(len(start_nodes)) if rows is None else rows
        nodes = start_nodes.astype(np.int64)
        active = np.flatnonzero(self.axis[nodes] != LEAF)
        while len(active):
            current = nodes[active]
            nodes[active] = current = self.left[current] + (
                x[self.axis[current], rows[active]] > self.threshold[current]
            )
            active = active[self.axis[current] != LEAF]
        return nodes

    def leading_to(self, leaves: np.ndarray) -> np.ndarray:
        """Return a boolean node mask that selects `leaves` and their ancestors."""
        internal_nodes = np.flatnonzero(self.axis != LEAF)
        parent = np.arange(len(self.axis))
        parent[self.left[internal_nodes]] = parent[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        node_mask = np.zeros(len(self.axis), bool)
        frontier = np.asarray(leaves)
        while len(frontier := frontier[~node_mask[frontier]]):
            node_mask[frontier], frontier = True, np.unique(parent[frontier])
        return node_mask

    def members(
        self, x: np.ndarray, start_node: int, rows: np.ndarray, node_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route `rows` from `start_node`, yielding (leaf, rows) for non-empty leaves in `node_mask`.

        `node_mask` comes from `leading_to`. Consecutive splits with only one selected child are
        collapsed into a bounding box, so each feature is checked once per chain.
        """
        stack = [(start_node, rows)] if node_mask[start_node] else []
        while stack:
            (node, rows), bounds = stack.pop(), {}
            while (axis := self.axis[node]) != LEAF:
                left = self.left[node]
                threshold = self.threshold[node]
                if node_mask[left] and node_mask[left + 1]:
                    break
                low, high = bounds.get(axis, (-np.inf, np.inf))
                node, bounds[axis] = (
                    (left, (low, threshold))
                    if node_mask[left]
                    else (left + 1, (threshold, high))
                )
            for bounded_axis, (low, high) in bounds.items():
                values = x[bounded_axis].take(rows)
                if not (in_bounds := (values > low) & (values <= high)).all():
                    rows = rows.compress(in_bounds)
            if len(rows) and axis == LEAF:
                yield node, rows
            elif len(rows):
                right_mask = x[axis].take(rows) > threshold
                stack += [
                    (left, rows.compress(~right_mask)),
                    (left + 1, rows.compress(right_mask)),
                ]
