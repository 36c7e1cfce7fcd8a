"""Executor-side functions that index a shard's training points once and then query the index."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from flowlens.operators.arrays import feature_matrix, pairs_to_complex, release_memory
from flowlens.operators.neighbors.boxes import Boxes, box_distances
from flowlens.operators.neighbors.shard import NO_NEIGHBOR, SearchParams, Shard

# Queries are routed in batches of at most this many (query, box) pairs, even if no box is pruned.
_MAX_PAIRS = 1 << 20
# Queries are searched in batches sized to hold this many neighbours.
_NEIGHBOR_BATCH_SIZE = 1 << 17


class ShardLayout(NamedTuple):
    """Bounding boxes of the training rows: one per cell, and a few tighter ones per shard.

    `outlines` holds the (low, high) shard bounds, with shape (2, n_features, n_shards, n_boxes).
    """

    cells: Boxes
    shards_per_cell: int
    outlines: np.ndarray


def prepared_schema(label_type: str) -> str:
    """Return the schema of a shard's single row. `_points` is null if any point was non-finite."""
    return (
        f"_shard int, _labels array<{label_type}>, _points binary, "
        "_first_id bigint, _outline array<double>"
    )


def prepare(
    search: SearchParams,
    axes: list[str],
    n_boxes: int,
    points: pa.Table | Iterator[pa.RecordBatch],
) -> pa.Table:
    """Index a shard and serialize it as one row, holding at most two copies of streamed points."""
    batches = points.to_batches() if isinstance(points, pa.Table) else points
    rows, shard = _build_shard(search, axes, batches)
    release_memory()
    columns = {
        "_shard": rows["_shard"][:1],
        "_labels": _to_list_array(
            np.array([len(rows)]), rows["_label"].combine_chunks()
        ),
        "_points": (
            _to_single_binary_array(shard.to_bytes())
            if shard
            else pa.nulls(1, pa.binary())
        ),
        "_first_id": rows["_id"][:1],
        "_outline": pa.array(
            [shard and shard.outline(n_boxes).ravel()], pa.list_(pa.float64())
        ),
    }
    return pa.table(columns)


def _build_shard(
    search: SearchParams, axes: list[str], batches: Iterable[pa.RecordBatch]
) -> tuple[pa.Table, Shard | None]:
    rows, x = _sort_by_id(pa.Table.from_batches(batches), axes)
    release_memory()
    return rows, (
        Shard.build(search, rows["_id"].to_numpy(), x) if np.isfinite(x).all() else None
    )


def _sort_by_id(points: pa.Table, axes: list[str]) -> tuple[pa.Table, np.ndarray]:
    """Return copies of the non-feature columns and the feature matrix, sorted by ascending id."""
    order = points["_id"].to_numpy().argsort(kind="stable")
    x = np.empty((len(axes), len(order)))
    for axis, name in enumerate(axes):
        x[axis] = feature_matrix([points[name]])[0, order]
    return points.drop_columns(axes).take(order), x


@dataclass(frozen=True)
class ShardSearch:
    """Cogroup functions that search a prepared shard.

    Both return the query columns in `kept`, plus `_found`: the nearest points with their reduced
    distances (the metric's sum of terms). `prepared` has no rows for an empty shard.
    """

    axes: list[str]
    search: SearchParams
    map: Broadcast

    def at_home(
        self, kept: list[str], queries: pa.Table, prepared: pa.Table
    ) -> pa.Table:
        """Search the queries' home shard and list the other shards that each must probe."""
        results = (
            self._at_home(kept, batch, prepared) for batch in self._parts(queries)
        )
        return pa.concat_tables(results)

    def on_visit(
        self, kept: list[str], queries: pa.Table, prepared: pa.Table
    ) -> pa.Table:
        """Probe another shard for points that improve on each query's current neighbours."""
        results = (
            self._on_visit(kept, batch, prepared) for batch in self._parts(queries)
        )
        return pa.concat_tables(results)

    def _parts(self, queries: pa.Table) -> Iterator[pa.Table]:
        size = max(1, _NEIGHBOR_BATCH_SIZE // self.search.k)
        return (
            queries.slice(start, size) for start in range(0, queries.num_rows, size)
        )

    def _at_home(
        self, kept: list[str], queries: pa.Table, prepared: pa.Table
    ) -> pa.Table:
        x = feature_matrix(queries.select(self.axes).columns)
        top_k, ids = self._nearest(x, prepared)
        padded_ids = np.append(ids, np.iinfo(np.int64).max)
        kth_id = padded_ids[np.minimum(top_k.imag[:, -1], len(ids)).astype(np.int64)]
        radius = pairs_to_complex(top_k.real[:, -1], kth_id)
        home = queries["_shard"][0].as_py()
        size = np.clip(_MAX_PAIRS // self.map.value.outlines[0, 0].size, 1, 4096)
        batches = (slice(start, start + size) for start in range(0, len(top_k), size))
        visits = pa.concat_arrays(
            [self._visits(x[:, b], radius[b], home) for b in batches]
        )
        result_cols = {"_found": _found(top_k, ids, prepared), "_visits": visits}
        return pa.table({name: queries[name] for name in kept} | result_cols)

    def _on_visit(
        self, kept: list[str], queries: pa.Table, prepared: pa.Table
    ) -> pa.Table:
        radius = queries["_reach"].to_numpy(), queries["_reach_id"].to_numpy()
        x = feature_matrix(queries.select(self.axes).columns)
        top_k, ids = self._nearest(x, prepared, radius)
        return queries.select(kept).append_column(
            "_found", _found(top_k, ids, prepared)
        )

    def _nearest(
        self,
        x: np.ndarray,
        prepared: pa.Table,
        radius: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k (distance, position) keys and the ids those positions index."""
        if not prepared.num_rows:
            return np.full((x.shape[1], self.search.k), NO_NEIGHBOR), np.empty(
                0, np.int64
            )
        shard = Shard.from_bytes(self.search, _first_value_buffer(prepared["_points"]))
        limit = radius and pairs_to_complex(
            radius[0], np.searchsorted(shard.ids, radius[1], "right") - 1
        )
        return shard.nearest(x, limit), shard.ids

    def _visits(self, x: np.ndarray, radius: np.ndarray, home: int) -> pa.Array:
        """List the other shards that may have points within each query's radius, nearest first."""
        (cells, per_cell, shard_bounds), metric = self.map.value, self.search.metric
        query, leaf, _ = cells.within(x, radius, metric)
        shard = np.add.outer(
            cells.splits.leaf_numbers[leaf] * per_cell, range(per_cell)
        ).ravel()
        query = query.repeat(per_cell)[shard != home]
        shard = shard[shard != home]
        n_boxes, (low, high) = shard_bounds.shape[-1], shard_bounds.reshape(
            2, len(x), -1
        )
        box_idx = np.add.outer(shard * n_boxes, range(n_boxes)).ravel()
        bound = box_distances(x, query.repeat(n_boxes), low, high, box_idx, metric)
        bound = bound.reshape(-1, n_boxes).min(axis=1)
        visits = np.flatnonzero(self.search.is_worth_a_look(bound, radius.real[query]))
        visits = visits[np.lexsort((bound[visits], query[visits]))]
        fields = [shard[visits].astype(np.int32), bound[visits]]
        n_visits = np.bincount(query[visits], minlength=len(radius))
        return _to_list_array(
            n_visits, pa.StructArray.from_arrays(fields, ["shard", "bound"])
        )


def _to_single_binary_array(data: bytes) -> pa.Array:
    """Wrap `data` in a single-element binary array without copying it."""
    offsets = np.array([0, len(data)], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def _first_value_buffer(column: pa.ChunkedArray) -> pa.Buffer:
    """Return a zero-copy view of a binary column's first value; indexing would copy it."""
    values = next(chunk for chunk in column.chunks if len(chunk))
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    start, end = np.frombuffer(offsets, offset_dtype, values.offset + 2)[-2:].tolist()
    return data.slice(start, end - start)


def _found(top_k: np.ndarray, ids: np.ndarray, prepared: pa.Table) -> pa.Array:
    is_valid = top_k.imag < np.inf
    positions = top_k.imag[is_valid].astype(np.int64)
    labels = prepared["_labels"].combine_chunks().flatten().take(positions)
    fields = [top_k.real[is_valid], ids[positions], labels]
    neighbors = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
    return _to_list_array(is_valid.sum(axis=1), neighbors)


def _to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
