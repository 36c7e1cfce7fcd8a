"""Level-wise growth of tree nodes until each fits in a single task.

Large nodes are processed in *waves* of several levels. After a wave, the rows of small nodes are
shuffled to the tasks that build their subtrees. Rows of nodes that are still large are
repartitioned by node, so that later passes skip finished rows and each task aggregates counts for
few nodes. Only the nodes of active waves are held in memory or broadcast.

Trees that share their rows defer repartitioning by node, as it duplicates each row per tree.
Until then, their blocks are *compacted* whenever the number of rows in large nodes halves, or the
number of large nodes grows by `NODE_GROWTH_FACTOR`. Compaction also balances the blocks across
cores and clusters rows by node, so a task emits a node's counts about once rather than every time
its memory fills up.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.operators.arrays import release_memory, run_starts
from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.columns import union_all
from flowlens.operators.trees.blocks import BLOCK_SCHEMA, pack, pack_active_rows, unpack
from flowlens.operators.trees.nodes import (
    ROOT,
    DIRECTIONS,
    NodeFormat,
    NodeArrays,
    StoppingCriteria,
)
from flowlens.operators.trees.search import ActiveSearches, Split, SplitSearch
from flowlens.operators.trees.subtrees import MAX_WEIGHT, grow_subtrees
from flowlens.runtime import (
    by_number,
    checkpoint,
    run_concurrently,
    cores,
    scratch_table,
    share,
)

# Maximum number of sibling waves that run concurrently.
CONCURRENT_WAVES = 4
# A wave ends when its large nodes hold less than this fraction of the rows scanned per pass.
ACTIVE_ROW_FRACTION = 0.5
# Shared rows are re-sorted when the number of large nodes has grown by this factor.
NODE_GROWTH_FACTOR = 4

_BATCH_BYTES = 4 << 20


class Node(NamedTuple):
    """A tree node and its class counts, aggregated from at most `n_stored` weighted rows."""

    tree: int
    path: str
    counts: list[int]
    n_stored: int
    axis: int = LEAF
    threshold: float = 0.0

    @property
    def n_rows(self) -> int:
        return sum(self.counts)

    @property
    def n_errors(self) -> int:
        return self.n_rows - max(self.counts, default=0)


class Wave:
    """The nodes of one wave: its roots, followed by each pair of children in split order."""

    def __init__(self, roots: Sequence[Node]):
        self.nodes = list(roots)
        self.levels = [0] * len(roots)
        self._left = [0] * len(roots)

    def split(self, index: int, split: Split) -> None:
        node, self._left[index] = self.nodes[index], len(self.nodes)
        self.nodes[index] = node._replace(axis=split.axis, threshold=split.threshold)
        for direction, (*counts, n_stored) in zip(
            DIRECTIONS, (split.left, split.right), strict=True
        ):
            self.nodes.append(Node(node.tree, node.path + direction, counts, n_stored))
            self.levels.append(self.levels[index] + 1)
            self._left.append(0)

    def splits(self) -> AxisSplits:
        axis, threshold = zip(
            *((node.axis, node.threshold) for node in self.nodes), strict=True
        )
        return AxisSplits(np.array(axis), np.array(threshold), np.array(self._left))


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees in waves, each with at most `wave_roots` roots and `wave_levels` or more levels."""

    node_format: NodeFormat
    search: SplitSearch
    stop: StoppingCriteria
    task_rows: int
    wave_levels: int
    wave_roots: int

    def grow(self, blocks: DataFrame, roots: Sequence[Node]) -> DataFrame:
        """Grow the trees under `roots` from the rows in `blocks` and return their node table."""
        spark = blocks.sparkSession
        wave = Wave(roots)
        searches = ActiveSearches(self.search, blocks)
        n_levels = self._levels(roots)
        n_visited = 0
        small_indices = []
        large_indices = []
        n_scanned = sum(root.n_stored for root in roots)
        n_sorted_nodes = len(roots)
        while True:
            new_indices = range(n_visited, n_visited := len(wave.nodes))
            splittable = [
                index for index in new_indices if self._can_grow(wave.nodes[index])
            ]
            small_indices += [
                index for index in splittable if self._fits_task(wave.nodes[index])
            ]
            oversized = [
                index for index in splittable if not self._fits_task(wave.nodes[index])
            ]
            pending = {*oversized, *(span.node for span in searches.waiting)}
            should_end_wave = bool(large_indices) or self._repays_regrouping(
                wave, roots, pending
            )
            for index in oversized:
                if should_end_wave and wave.levels[index] >= n_levels:
                    large_indices.append(index)
                else:
                    searches.enter([index])
            if not searches.waiting:
                break
            n_active = sum(wave.nodes[index].n_stored for index in pending)
            needs_sort = (
                _roots_share_rows(roots)
                and len(pending) >= NODE_GROWTH_FACTOR * n_sorted_nodes
            )
            if not should_end_wave and (
                needs_sort or n_active < ACTIVE_ROW_FRACTION * n_scanned
            ):
                searches.blocks = _compact(searches.blocks, wave, pending)
                n_scanned = n_active
                n_sorted_nodes = max(n_sorted_nodes, len(pending))
            for index, split in searches.advance(wave.splits()):
                wave.split(index, split)

        deferred = {*small_indices, *large_indices}
        finalized_nodes = [
            n for i, n in enumerate(wave.nodes) if i not in deferred and n.n_rows
        ]
        steps = (
            (self._finish_in_tasks, small_indices),
            (self._next_waves, large_indices),
        )
        subtree_dfs = run_concurrently(
            spark,
            *(
                partial(step, blocks, wave, indices)
                for step, indices in steps
                if indices
            ),
        )
        finalized_df = spark.createDataFrame(
            self._table(finalized_nodes), self.node_format.schema
        )
        return union_all([finalized_df.coalesce(1), *subtree_dfs])

    def _levels(self, roots: Sequence[Node]) -> int:
        """Return the minimum number of levels for a wave.

        Repartitioning duplicates rows shared by trees, so their first wave is as wide as possible.
        """
        extra_levels = max((self.wave_roots // len(roots)).bit_length() - 1, 0)
        return self.wave_levels + _roots_share_rows(roots) * extra_levels

    def _repays_regrouping(
        self, wave: Wave, roots: Sequence[Node], pending: set[int]
    ) -> bool:
        """Return whether passes scan mostly finished rows or aggregate counts for too many nodes.

        A nearly pure node loses only a few rows per level, so repartitioning it would gain nothing.
        """
        n_scanned = (max if roots[0].path == ROOT else sum)(
            root.n_stored for root in roots
        )
        return (
            sum(wave.nodes[index].n_stored for index in pending)
            < ACTIVE_ROW_FRACTION * n_scanned
            or len(pending) > min(len(roots) << self.wave_levels, self.wave_roots)
            or len(wave.nodes) > self.wave_roots << self.wave_levels
        )

    def _can_grow(self, node: Node) -> bool:
        return self.stop.allows(len(node.path) - 1, node.n_errors)

    def _fits_task(self, node: Node) -> bool:
        return node.path != ROOT and self._load(node) <= self.task_rows

    def _load(self, node: Node) -> int:
        """Return a node's task load in rows, scaled up if its weight is the tighter limit."""
        return max(
            node.n_stored, math.ceil(2 * self.task_rows * node.n_rows / MAX_WEIGHT)
        )

    def _table(self, nodes: Sequence[Node]) -> pa.Table:
        if not nodes:
            return self.node_format.arrow_schema.empty_table()
        tree, path, counts, _, axis, threshold = map(np.array, zip(*nodes, strict=True))
        is_nonzero = counts > 0
        sparse_counts = (
            is_nonzero.sum(axis=1),
            np.nonzero(is_nonzero)[1],
            counts[is_nonzero],
        )
        return self.node_format.table(
            NodeArrays(tree, path, axis, threshold, *sparse_counts)
        )

    def _finish_in_tasks(
        self, blocks: DataFrame, wave: Wave, small_indices: list[int]
    ) -> DataFrame:
        """Shuffle each node to one task and grow its subtree, with at most `task_rows` rows per task."""
        spark = blocks.sparkSession
        nodes = [wave.nodes[index] for index in small_indices]
        loads = np.array([self._load(node) for node in nodes])
        # A node with at least `target_rows` rows gets its own task; other tasks get under twice that.
        target_rows = min(
            math.ceil(self.task_rows / 2), math.ceil(loads.sum() / (4 * cores(spark)))
        )
        load_order = np.argsort(-loads, kind="stable")
        task_ids = np.empty_like(loads)
        buckets = run_starts(loads[load_order]) // target_rows
        _, task_ids[load_order] = np.unique(buckets, return_inverse=True)

        trees = np.array([n.tree for n in nodes])
        paths = np.array([n.path for n in nodes], object)
        roots = share(spark, (trees, paths))
        node_format = self.node_format
        stop = self.stop

        def build_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _finish_subtrees(roots, node_format, stop, batches).to_batches()
            release_memory()

        task_groups = _repartition_by_node(
            blocks, wave, small_indices, task_ids, np.ones_like(task_ids)
        ).groupBy("task")
        return checkpoint(task_groups.applyInArrow(build_subtrees, node_format.schema))

    def _next_waves(
        self, blocks: DataFrame, wave: Wave, large_indices: list[int]
    ) -> DataFrame:
        """Repartition each large node's rows across enough tasks and grow the nodes in new waves."""
        roots_per_wave = self.wave_roots
        nodes = [wave.nodes[index] for index in large_indices]
        rows_per_core = math.ceil(
            sum(node.n_stored for node in nodes) / cores(blocks.sparkSession)
        )
        target_rows = min(self.task_rows, max(rows_per_core, self.task_rows // 4))
        n_tasks = np.array([math.ceil(node.n_stored / target_rows) for node in nodes])
        partitioned_df = _repartition_by_node(
            blocks, wave, large_indices, run_starts(n_tasks), n_tasks, self.search.edges
        )
        with_wave_df = partitioned_df.withColumn(
            "wave", expr(f"roots[0] DIV {roots_per_wave}")
        )
        reindexed_df = with_wave_df.withColumn(
            "roots", expr(f"array(roots[0] - wave * {roots_per_wave})")
        )
        reader = blocks.sparkSession.read.schema(BLOCK_SCHEMA)
        subtree_dfs = []
        with scratch_table(reindexed_df, partition_by="wave") as scratch_dir:
            wave_jobs = [
                partial(
                    self.grow, reader.parquet(f"{scratch_dir}/wave={wave_id}"), roots
                )
                for wave_id, roots in enumerate(batched(nodes, roots_per_wave))
            ]
            for job_batch in batched(wave_jobs, CONCURRENT_WAVES):
                subtree_dfs += run_concurrently(blocks.sparkSession, *job_batch)
        return union_all(subtree_dfs)


def _roots_share_rows(roots: Sequence[Node]) -> bool:
    return len(roots) > 1 and roots[0].path == ROOT


def _compact(blocks: DataFrame, wave: Wave, node_indices: set[int]) -> DataFrame:
    """Checkpoint the given nodes' rows once, under their current roots, with one partition per core."""
    spark, splits = blocks.sparkSession, wave.splits()
    shared = share(spark, (splits, splits.leading_to(np.array(list(node_indices)))))
    active_df = blocks.mapInArrow(
        partial(_compact_blocks, shared), f"{BLOCK_SCHEMA}, home int, task int"
    )
    sorted_df = by_number(active_df, "task", cores(spark)).sortWithinPartitions("home")
    return checkpoint(sorted_df.drop("home", "task"))


def _compact_blocks(
    shared: Broadcast, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack active rows. The sort key `home` is a row's node in the last tree where it is active."""
    (splits, node_mask), task_ids = shared.value, count(TaskContext.get().partitionId())
    for batch in unpack(blocks):
        active_weights = {}
        sort_keys = np.zeros(len(batch.y), np.int32)
        for root, root_rows, weights in batch.roots():
            active_weights[root] = np.zeros_like(weights)
            for node, rows in splits.members(batch.x, root, root_rows, node_mask):
                active_weights[root][rows], sort_keys[rows] = weights.take(rows), node
        for block in pack_active_rows(batch, active_weights, sort_keys):
            yield pa.RecordBatch.from_pylist(
                [block | {"task": np.int32(next(task_ids))}]
            )


def _repartition_by_node(
    blocks: DataFrame,
    wave: Wave,
    node_indices: list[int],
    first_task: np.ndarray,
    n_tasks: np.ndarray,
    edges: Sequence[np.ndarray] = (),
) -> DataFrame:
    """Repack the rows of `node_indices[i]` under root `i`, round-robin across that node's tasks."""
    node_to_root = np.full(len(wave.nodes), -1)
    node_to_root[node_indices] = np.arange(len(node_indices))
    shared = share(
        blocks.sparkSession, (wave.splits(), node_to_root, first_task, n_tasks, edges)
    )
    assigned_df = blocks.mapInArrow(
        partial(_assign_blocks_to_tasks, shared), f"{BLOCK_SCHEMA}, task int"
    )
    return by_number(assigned_df, "task", int((first_task + n_tasks).max()))


def _assign_blocks_to_tasks(
    shared: Broadcast, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splits, node_to_root, first_task, n_tasks, edges = shared.value
    node_mask = splits.leading_to(np.flatnonzero(node_to_root >= 0))
    task_offsets = np.full(len(n_tasks), TaskContext.get().partitionId())
    buffer, n_bytes = [], 0
    for batch in unpack(blocks):
        for old_root, root_rows, weights in batch.roots():
            for node, rows in splits.members(batch.x, old_root, root_rows, node_mask):
                root = int(node_to_root[node])
                x = batch.doubles(rows)
                y = batch.y.take(rows)
                for block in pack([root], weights[None, rows], x, y, edges):
                    task_offsets[root] += 1
                    task_id = np.int32(
                        first_task[root] + task_offsets[root] % n_tasks[root]
                    )
                    buffer.append(block | {"task": task_id})
                    n_bytes += len(block["x"])
                    if n_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _finish_subtrees(
    roots: Broadcast,
    node_format: NodeFormat,
    stop: StoppingCriteria,
    blocks: Iterator[pa.RecordBatch],
) -> pa.Table:
    """Grow a task's subtrees. Blocks are streamed, so only their concatenated copy stays in memory."""
    (batch,) = unpack(blocks, limit=math.inf)
    release_memory()
    return node_format.table(grow_subtrees(batch.chunk(), *roots.value, stop))
