"""Route rows through trees too large to broadcast, using one shuffle regardless of depth.

Only the upper splits that cover many training rows (the `Crown`) are broadcast. Each subtree below
them has few training rows, and therefore few nodes. Subtrees are grouped into buckets, and each
task loads a bucket's nodes before streaming its rows. Both are shuffled as Arrow IPC payloads.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from flowlens.functions.sql import quoted
from flowlens.operators.arrays import feature_matrix, release_memory, run_starts
from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.trees.nodes import ROOT, DIRECTIONS
from flowlens.operators.trees.routing import ROUTER_COLUMNS, Router
from flowlens.runtime import by_number, collect_if_small, share

_PAYLOAD_SCHEMA = "task int, has_rows boolean, parcel binary"
_BUFFER_BYTES = 16 << 20
_SAMPLE_ROWS_PER_SLICE = 100


@dataclass(frozen=True)
class Crown:
    """The upper `splits` of `trees`. Each leaf is a subtree root with a `depth` and a `bucket`."""

    features: tuple[str, ...]
    trees: pa.Array
    splits: AxisSplits
    depth: np.ndarray
    bucket: np.ndarray

    @classmethod
    def collect(
        cls, nodes_df: DataFrame, features: Sequence[str], limit: int
    ) -> "Crown | None":
        """Collect splits with over `limit` training rows, or return None if over `limit` nodes."""
        flagged_df = nodes_df.withColumn(
            "is_split", expr(f"feature IS NOT NULL AND n_rows > {limit}")
        )
        columns = "tree", "node", "is_split", "feature", "threshold", "n_rows"
        table = collect_if_small(
            flagged_df.filter("is_split OR depth = 0").select(*columns), limit
        )
        if table is None:
            return None
        sizes = {(row["tree"], row["node"]): row["n_rows"] for row in table.to_pylist()}
        rules = {
            (row["tree"], row["node"]): (
                features.index(row["feature"]),
                row["threshold"],
            )
            for row in table.filter(table["is_split"]).to_pylist()
        }
        trees = sorted(tree for tree, node in sizes if node == ROOT)
        bfs_order, level = [], [(tree, ROOT) for tree in trees]
        while level:
            bfs_order += level
            parents = filter(rules.__contains__, level)
            level = []
            for tree, node in parents:
                children = [(tree, node + direction) for direction in DIRECTIONS]
                n_remaining = sizes[tree, node] - sum(
                    sizes.get(child, 0) for child in children
                )
                sizes |= {child: sizes.get(child, n_remaining) for child in children}
                level += children
        axis, threshold = map(
            np.array, zip(*(rules.get(n, (LEAF, 0.0)) for n in bfs_order))
        )
        subtree_sizes = np.minimum([sizes[node] for node in bfs_order], limit) * (
            axis == LEAF
        )
        return cls(
            tuple(features),
            pa.array(trees, pa.int32()),
            AxisSplits.breadth_first(axis, threshold),
            np.array([len(node) - 1 for _, node in bfs_order]),
            run_starts(subtree_sizes) // limit,
        )

    def subtrees_of_rows(
        self, tree_ids: pa.Array, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's subtree and a mask of rows with a known tree and finite features."""
        root = pc.index_in(tree_ids, self.trees).fill_null(-1).to_numpy()
        subtree = self.splits.descend(x, np.maximum(root, 0))
        return subtree, (root >= 0) & np.isfinite(x).all(axis=0)

    def subtrees_of_nodes(self, tree_ids: pa.Array, paths: pa.Array) -> np.ndarray:
        """Return the index of the deepest node in `splits` along each path."""
        paths = paths.cast(pa.large_string())
        _, offsets, data = paths.buffers()
        starts = np.frombuffer(offsets, np.int64)[paths.offset :]
        lengths = pc.binary_length(paths).to_numpy()
        chars = np.frombuffer(data, np.uint8)
        node_idx = pc.index_in(tree_ids, self.trees).to_numpy().astype(np.int64)
        active, depth = np.arange(len(node_idx)), 1
        while len(active):
            active = active[
                (self.splits.axis[node_idx[active]] != LEAF) & (lengths[active] > depth)
            ]
            goes_right = chars[starts[active] + depth] == ord(DIRECTIONS[1])
            node_idx[active] = self.splits.left[node_idx[active]] + goes_right
            depth += 1
        return node_idx


def route_by_subtrees(
    df: DataFrame,
    nodes_df: DataFrame,
    crown: Crown,
    schema: StructType,
    rows_per_task: int,
) -> DataFrame:
    """Route rows to their leaves. `schema` selects from `df`'s columns, `leaf` and `prediction`.

    To handle skew, a bucket whose size, estimated by sampling, exceeds `rows_per_task` is split
    across several tasks.
    """

    @arrow_udf("bigint")
    def get_bucket(tree_ids: pa.Array, *columns: pa.Array) -> pa.Array:
        return pa.array(
            crown.bucket[crown.subtrees_of_rows(tree_ids, feature_matrix(columns))[0]]
        )

    fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / rows_per_task)
    sample_df = df.sample(fraction, seed=0).select(
        get_bucket("_tree", *map(quoted, crown.features))
    )
    n_tasks = np.ones(crown.bucket.max() + 1, np.int64)
    for bucket, n_sampled in (
        sample_df.toDF("bucket").groupBy("bucket").count().collect()
    ):
        n_tasks[bucket] += int(n_sampled / (fraction * rows_per_task))

    shared = share(df.sparkSession, (crown, run_starts(n_tasks), n_tasks))
    node_payloads_df = nodes_df.select(*ROUTER_COLUMNS).mapInArrow(
        _with_memory_release(_serialize_subtrees, shared), _PAYLOAD_SCHEMA
    )
    row_payloads_df = df.mapInArrow(
        _with_memory_release(_serialize_rows, shared), _PAYLOAD_SCHEMA
    )
    return (
        by_number(node_payloads_df.union(row_payloads_df), "task", int(n_tasks.sum()))
        .sortWithinPartitions("task", "has_rows")
        .mapInArrow(
            _with_memory_release(_route_rows, crown.features, schema.names),
            schema.toNullable(),
        )
    )


def _with_memory_release(func: Callable, *args: object) -> Callable:
    """Wrap `func` to release unused memory before and after processing a partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(*args, batches)
        release_memory()

    return process_partition


def _serialize_subtrees(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each subtree as a standalone tree, replicated to every task for its bucket."""
    crown, first_task, n_tasks = shared.value
    for nodes in _coalesce_batches(batches):
        subtree = crown.subtrees_of_nodes(nodes["tree"], nodes["node"])
        overrides = {
            "tree": subtree,
            "depth": nodes["depth"].to_numpy() - crown.depth[subtree],
        }
        nodes = pa.record_batch(
            {name: nodes[name] for name in ROUTER_COLUMNS} | overrides
        )
        in_subtree = crown.splits.axis[subtree] == LEAF
        payloads = _serialize_by_bucket(
            nodes.filter(in_subtree), crown.bucket[subtree[in_subtree]]
        )
        task_payloads = (
            (first_task[b] + replica, p)
            for b, p in payloads
            for replica in range(n_tasks[b])
        )
        yield from _batch_payloads(task_payloads, has_rows=False)


def _serialize_rows(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize rows and distribute the payloads round-robin across each bucket's tasks.

    `_subtree` is null for rows that cannot be scored.
    """
    crown, first_task, n_tasks = shared.value

    def assign_to_tasks(salt: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features = batch.select(crown.features).columns
        subtree, is_valid = crown.subtrees_of_rows(
            batch["_tree"], feature_matrix(features)
        )
        batch = batch.append_column("_subtree", pa.array(subtree, mask=~is_valid))
        payloads = _serialize_by_bucket(batch, crown.bucket[subtree])
        task_payloads = (
            (first_task[b] + salt % n_tasks[b], payload) for b, payload in payloads
        )
        return _batch_payloads(task_payloads, has_rows=True)

    salts = count(TaskContext.get().partitionId())
    return chain.from_iterable(map(assign_to_tasks, salts, _coalesce_batches(batches)))


def _route_rows(
    features: Sequence[str], columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    deserialized = (
        (
            task.as_py(),
            has_rows.as_py(),
            pa.ipc.open_stream(payload.as_py()).read_next_batch(),
        )
        for batch in batches
        for task, has_rows, payload in zip(*batch.columns, strict=True)
    )
    for (_, has_rows), payloads in groupby(deserialized, itemgetter(0, 1)):
        task_batches = map(itemgetter(2), payloads)
        if not has_rows:
            router = Router.of(pa.Table.from_batches(task_batches), features)
            continue
        for rows in _coalesce_batches(task_batches, _BUFFER_BYTES // 8):
            x = feature_matrix(rows.select(features).columns)
            leaf, prediction = router.exits(x, "tree", rows["_subtree"])
            arrays = dict(
                zip(rows.column_names, rows.columns), leaf=leaf, prediction=prediction
            )
            yield pa.record_batch({name: arrays[name] for name in columns})


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about `limit` bytes each, keeping no reference to the yielded batches."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= limit:
            buffer, n_bytes = [pa.concat_batches(buffer)], 0
            yield buffer.pop()
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()


def _serialize_by_bucket(
    batch: pa.RecordBatch, buckets: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    sizes = np.bincount(buckets)
    for bucket, start in zip(
        np.flatnonzero(sizes), run_starts(sizes[sizes > 0]), strict=True
    ):
        yield bucket, _packed(batch.take(order[start : start + sizes[bucket]]))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _batch_payloads(
    payloads: Iterable[tuple[int, bytes]], has_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Yield payloads in small batches to avoid holding all serialized rows in memory at once."""
    buffer, n_bytes = [], 0
    for task, payload in payloads:
        if n_bytes >= _BUFFER_BYTES // 8:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
        buffer.append({"task": np.int32(task), "has_rows": has_rows, "parcel": payload})
        n_bytes += len(payload)
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
