"""Executor-side stages of a split search pass: building histograms and evaluating splits.

A span is a range of one feature's values at one node. It is divided into histogram bins (cells).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from flowlens.operators.axis_splits import AxisSplits
from flowlens.operators.trees.blocks import BLOCK_GROUP_ROWS, BlockGroup, unpack
from flowlens.operators.trees.gini import exact_impurity, impurity, impurity_lower_bound

# Maximum number of subspans that a span is refined into for further search.
SUBSPANS = 8
# Impurities within this per-row tolerance are compared again using exact arithmetic.
TOLERANCE = 1e-12
# Sentinel shift value for spans binned by quantile edges.
BY_EDGES = -1

# A task serializes a span's counts as one row: an array with one record per bin and class.
SPAN_COUNTS_SCHEMA = "span bigint, counts binary"
# A candidate is either a split between `low` and `high`, or a span covering [low, high].
CANDIDATE_SCHEMA = pa.schema(
    {
        "span": pa.int64(),
        "is_split": pa.bool_(),
        "impurity": pa.float64(),
        "low": pa.float64(),
        "high": pa.float64(),
        "n_stored": pa.int64(),
        "below": pa.list_(pa.int64()),
        "above": pa.list_(pa.int64()),
    }
)

_COUNT_DTYPE = np.dtype(
    [
        ("cell", "i8"),
        ("y", "u2"),
        ("n", "i8"),
        ("n_stored", "i8"),
        ("low", "f8"),
        ("high", "f8"),
    ]
)
# Merge a span's partial counts once more than this many records are buffered.
_WAITING_COUNTS = 200_000
_SPANS_PER_BATCH = 256
# A task flushes its buffered counts once they exceed this size.
_HELD_BYTES = 48 << 20
# Array overhead, in bytes, of buffering one block group's matching rows.
_HIT_OVERHEAD = 400
# Sized so that all features of a batch fit in the CPU cache.
_ROWS_PER_BATCH = 2048


class PassPlan(NamedTuple):
    """Broadcast state for one pass. Spans are stored as parallel arrays, sorted by node."""

    upper: AxisSplits
    axis: np.ndarray
    node: np.ndarray
    low: np.ndarray
    high: np.ndarray
    below: np.ndarray
    above: np.ndarray
    shift: np.ndarray
    n_first_cells: int

    @property
    def n_classes(self) -> int:
        return self.below.shape[1] - 1


def to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Map doubles to int64 keys with the same sort order."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


def count(
    shared: Broadcast, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute class counts and min/max values for each non-empty bin in `blocks`."""
    records = (
        {"span": span, "counts": counts.tobytes()}
        for span, counts in _count_cells(shared.value, unpack(blocks))
    )
    yield from map(
        pa.RecordBatch.from_pylist, map(list, batched(records, _SPANS_PER_BATCH))
    )


def assess(
    shared: Broadcast, counted: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts and yield each span's candidates. Input must be grouped by span."""
    plan: PassPlan = shared.value
    rows = (
        (span, np.frombuffer(counts.as_buffer(), _COUNT_DTYPE))
        for batch in counted
        for span, counts in zip(batch["span"].to_pylist(), batch["counts"], strict=True)
    )
    candidates = (
        dict(zip(CANDIDATE_SCHEMA.names, candidate, strict=True))
        for span, parts in groupby(rows, itemgetter(0))
        for candidate in _find_split_candidates(
            plan, span, _merge_counts(map(itemgetter(1), parts), plan.n_classes)
        )
    )
    for records in batched(candidates, _SPANS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(records), CANDIDATE_SCHEMA)


def _find_split_candidates(
    plan: PassPlan, span: int, counts: np.ndarray
) -> list[tuple]:
    """Return a span's best split at a bin boundary, plus subspans that may contain a better one."""
    inside, low, high = _summarize_sorted_cells(counts, plan.n_classes)
    cumulative = plan.below[span] + np.cumsum(inside, axis=0)
    before = cumulative - inside
    after = plan.above[span] + cumulative[-1] - cumulative

    candidates, upper_bound = [], np.inf
    if len(inside) > 1:
        left = cumulative[:-1, :-1]
        right = after[:-1, :-1]
        impurities = impurity(left) + impurity(right)
        upper_bound = impurities.min() + TOLERANCE * (left[0] + right[0]).sum()
        near_ties = np.flatnonzero(impurities <= upper_bound)
        i = min(
            near_ties, key=lambda i: exact_impurity(left[i]) + exact_impurity(right[i])
        )
        candidates.append(
            (span, True, impurities[i], high[i], low[i + 1], 0, cumulative[i], after[i])
        )

    splittable = np.flatnonzero(low < high)
    lower_bounds = impurity_lower_bound(
        *(totals[splittable, :-1] for totals in (before, inside, after))
    )
    candidate_bins = splittable[lower_bounds <= upper_bound]
    lower_bounds = lower_bounds[lower_bounds <= upper_bound]
    subspans = candidate_bins * SUBSPANS // len(inside)
    for subspan in np.unique(subspans):
        i, j = candidate_bins[subspans == subspan][[0, -1]]
        lower_bound = lower_bounds[subspans == subspan].min()
        n_stored = inside[i : j + 1, -1].sum()
        candidates.append(
            (span, False, lower_bound, low[i], high[j], n_stored, before[i], after[j])
        )
    return candidates


def _count_cells(
    plan: PassPlan, groups: Iterable[BlockGroup]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield partial bin counts per span, pre-aggregated across block groups.

    Block groups and nodes both grow in number with the data, so emitting per pair would not scale.
    """
    active_nodes = plan.upper.leading_to(plan.node)
    buffer = _CountBuffer(plan)
    for group in groups:
        for root, root_rows, weight in group.roots():
            for node, row_indices in plan.upper.members(
                group.x, root, root_rows, active_nodes
            ):
                buffer.add(group, node, row_indices, weight)
                if buffer.n_bytes > _HELD_BYTES:
                    yield from buffer.drain()
    yield from buffer.drain()


class _NodeHistogram:
    """Class counts for one node over the initial bins of every feature.

    With many classes, histograms can fill a task's buffer and force repeated flushes. To save memory,
    counters use the smallest dtype that fits the row count, and duplicate counters are allocated lazily.
    """

    def __init__(self, n_features: int, n_bins: int, n_classes: int):
        self._shape = (n_features, n_bins)
        self._n_rows = 0
        self._first = np.arange(n_features)[:, None] * n_bins
        self._low, self._high = (
            np.full(n_features * n_bins, fill) for fill in (np.inf, -np.inf)
        )
        self._n_stored = np.zeros(n_classes * len(self._low), np.uint8)
        self._n_merged = np.zeros(0, np.int64)

    @property
    def n_bytes(self) -> int:
        return self._n_stored.nbytes + self._n_merged.nbytes + 2 * self._low.nbytes

    def add(
        self, group: BlockGroup, row_indices: np.ndarray, weight: np.ndarray
    ) -> None:
        self._n_rows += len(row_indices)
        count_dtype = np.min_scalar_type(self._n_rows).type
        self._n_stored = self._n_stored.astype(count_dtype, copy=False)
        for start in range(0, len(row_indices), _ROWS_PER_BATCH):
            indices = row_indices[start : start + _ROWS_PER_BATCH]
            bin_ids = group.cells.take(indices, axis=1) + self._first
            values = group.doubles(indices)
            np.minimum.at(self._low, bin_ids.ravel(), values.ravel())
            np.maximum.at(self._high, bin_ids.ravel(), values.ravel())
            bin_ids += group.y.take(indices).astype(np.int64) * len(self._low)
            np.add.at(self._n_stored, bin_ids.ravel(), count_dtype(1))
            if (n_duplicates := weight.take(indices).astype(np.int64) - 1).any():
                if not len(self._n_merged):
                    self._n_merged = np.zeros(len(self._n_stored), np.int64)
                np.add.at(
                    self._n_merged, bin_ids.ravel(), np.tile(n_duplicates, len(bin_ids))
                )

    def counts(self, axis: int) -> np.ndarray:
        bin_ids, y = np.nonzero(self._n_stored.reshape(-1, *self._shape)[:, axis].T)
        counts = np.empty(len(bin_ids), _COUNT_DTYPE)
        bin_idx = self._first[axis] + bin_ids
        flat_idx = y * len(self._low) + bin_idx
        counts["cell"], counts["y"], counts["n_stored"] = (
            bin_ids,
            y,
            self._n_stored[flat_idx],
        )
        counts["n"] = counts["n_stored"] + (
            self._n_merged[flat_idx] if len(self._n_merged) else 0
        )
        counts["low"], counts["high"] = self._low[bin_idx], self._high[bin_idx]
        return counts


class _CountBuffer:
    """Per-task buffer of histograms for new nodes and rows that fall within refined spans."""

    def __init__(self, plan: PassPlan):
        self._plan, self.n_bytes = plan, 0
        self._whole = defaultdict(list)
        self._narrow = defaultdict(dict)
        for span, (node, axis) in enumerate(
            zip(plan.node.tolist(), plan.axis.tolist())
        ):
            if plan.shift[span] == BY_EDGES:
                self._whole[node].append(span)
            else:
                self._narrow[node].setdefault(axis, []).append(span)
        self._histograms = {}
        self._hits = defaultdict(list)

    def add(
        self, group: BlockGroup, node: int, row_indices: np.ndarray, weight: np.ndarray
    ) -> None:
        if node in self._whole:
            if node not in self._histograms:
                shape = len(group.x), self._plan.n_first_cells, self._plan.n_classes
                self._histograms[node] = _NodeHistogram(*shape)
            else:
                self.n_bytes -= self._histograms[node].n_bytes
            self._histograms[node].add(group, row_indices, weight)
            self.n_bytes += self._histograms[node].n_bytes
        for axis, (first_span, *other_spans) in self._narrow[node].items():
            values = group.x[axis].take(row_indices).astype(np.float64, copy=False)
            in_range = self._is_inside(first_span, values)
            for span in other_spans:
                in_range |= self._is_inside(span, values)
            if len(positions := np.flatnonzero(in_range)):
                matched_rows = row_indices.take(positions)
                matches = (
                    values.take(positions),
                    group.y.take(matched_rows),
                    weight.take(matched_rows),
                )
                self._hits[node, axis].append(matches)
                self.n_bytes += _HIT_OVERHEAD + sum(array.nbytes for array in matches)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._histograms:
            node, histogram = self._histograms.popitem()
            for span in self._whole[node]:
                yield span, histogram.counts(self._plan.axis[span])
        while self._hits:
            (node, axis), parts = self._hits.popitem()
            matches = list(map(np.concatenate, zip(*parts, strict=True)))
            for start in range(0, len(matches[0]), BLOCK_GROUP_ROWS):
                chunk = (array[start : start + BLOCK_GROUP_ROWS] for array in matches)
                yield from self._in_spans(self._narrow[node][axis], *chunk)
        self.n_bytes = 0

    def _in_spans(
        self, spans: list[int], values: np.ndarray, y: np.ndarray, weight: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        plan, is_weighted = self._plan, weight.max() > 1
        for span in spans:
            if len(indices := np.flatnonzero(self._is_inside(span, values))):
                n = weight[indices] if is_weighted else None
                span_values = values[indices]
                bin_ids = to_sortable_bits(span_values) >> plan.shift[span]
                yield span, _aggregate_counts(
                    plan.n_classes,
                    bin_ids,
                    y[indices],
                    n,
                    None,
                    span_values,
                    span_values,
                )

    def _is_inside(self, span: int, values: np.ndarray) -> np.ndarray:
        return (values >= self._plan.low[span]) & (values <= self._plan.high[span])


def _aggregate_counts(
    n_classes: int,
    bin_ids: np.ndarray,
    y: np.ndarray,
    n: np.ndarray | None,
    n_stored: np.ndarray | None,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Aggregate and sort counts by (bin, class). `n` and `n_stored` count as 1 per row if None."""
    min_bin = int(bin_ids.min())
    max_bin = int(bin_ids.max())
    if (max_bin - min_bin) * n_classes <= 8 * len(bin_ids):
        bins = min_bin + np.arange(max_bin - min_bin + 1)
        bin_idx = bin_ids - min_bin
        keys, key_idx = np.arange(len(bins) * n_classes), bin_idx * n_classes + y
    else:
        bins, bin_idx = np.unique(bin_ids, return_inverse=True)
        keys, key_idx = np.unique(bin_idx * n_classes + y, return_inverse=True)
    stored_counts = np.bincount(key_idx, n_stored)
    nonempty = np.flatnonzero(stored_counts > 0)
    counts, (bin_idx, y) = np.empty(len(nonempty), _COUNT_DTYPE), np.divmod(
        keys[nonempty], n_classes
    )
    counts["cell"], counts["y"], counts["n_stored"] = (
        bins[bin_idx],
        y,
        stored_counts[nonempty],
    )
    counts["n"] = (stored_counts if n is None else np.bincount(key_idx, n))[nonempty]
    counts["low"], counts["high"] = (
        bound[nonempty]
        for bound in _min_max_by_group(key_idx, low, high, len(stored_counts))
    )
    return counts


def _merge_counts(parts: Iterable[np.ndarray], n_classes: int) -> np.ndarray:
    def merge(arrays: list[np.ndarray]) -> np.ndarray:
        counts = np.frombuffer(b"".join(arrays), _COUNT_DTYPE)
        return _aggregate_counts(
            n_classes, *(counts[name].copy() for name in _COUNT_DTYPE.names)
        )

    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered > _WAITING_COUNTS:
            buffer, n_buffered = [merge(buffer)], 0
    return merge(buffer)


def _summarize_sorted_cells(
    counts: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts, minimum and maximum of each bin, in ascending order of value."""
    is_first = np.append(True, counts["cell"][:-1] != counts["cell"][1:])
    starts = np.flatnonzero(is_first)
    bin_counts = np.zeros((len(starts), n_classes + 1), np.int64)
    bin_counts[np.cumsum(is_first) - 1, counts["y"]] = counts["n"]
    bin_counts[:, -1] = np.add.reduceat(counts["n_stored"], starts)
    low, high = counts["low"], counts["high"]
    return (
        bin_counts,
        np.minimum.reduceat(low, starts),
        np.maximum.reduceat(high, starts),
    )


def _min_max_by_group(
    group_ids: np.ndarray, low: np.ndarray, high: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    group_min = np.full(n_groups, np.inf)
    group_max = np.full(n_groups, -np.inf)
    np.minimum.at(group_min, group_ids, low)
    np.maximum.at(group_max, group_ids, high)
    return group_min, group_max
