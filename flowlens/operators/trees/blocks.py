"""Columnar block storage for training rows.

Training a tree scans its rows many times. A block packs a few thousand rows into one Spark row, so
a scan copies bytes instead of converting fields. Each row has a weight for each of the block's
`roots`: 0 if the row is held out, and more than 1 if it represents duplicates. This lets trees
share storage and scans, and collapses large groups of duplicates before any shuffle. Blocks scanned
by the split search also store the initial histogram bin of every value in `cells`.

Each row is transferred in every pass and shuffled once per tree. Most features are small integers,
so each is downcast to the smallest supported dtype that is lossless, as recorded in `kinds`.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from flowlens.functions.sql import quoted
from flowlens.operators.arrays import iter_binary_buffers, feature_matrix
from flowlens.operators.trees.nodes import NodeFormat

BLOCK_SCHEMA = "roots array<bigint>, weights binary, kinds string, x binary, y binary, cells binary"
BLOCK_ROWS = 10_000
BLOCK_GROUP_ROWS = 200_000
# Weights slow down subtree training, so only deduplicate when it removes this fraction of rows.
MIN_DEDUP_SAVINGS = 0.1

_CLASS_DTYPE = np.uint16
_DOWNCAST_DTYPES = (np.uint16, np.float32)


class TrainingChunk(NamedTuple):
    """Feature columns `x` and labels `y`, where `row[i]` has weight `weight[i]` for `root[i]`."""

    x: Sequence[np.ndarray]
    y: np.ndarray
    row: np.ndarray
    root: np.ndarray
    weight: np.ndarray


class BlockGroup(NamedTuple):
    """Concatenated blocks. `weights` maps each root to its blocks' (row offset, weights) pairs.

    Each feature in `x` uses the smallest dtype that fits all of its blocks.
    """

    x: Sequence[np.ndarray]
    y: np.ndarray
    cells: np.ndarray
    weights: dict[int, list[tuple[int, np.ndarray]]]

    def doubles(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as a float64 matrix of shape (features, rows)."""
        x = np.empty((len(self.x), len(row_indices)))
        for axis, values in enumerate(self.x):
            x[axis] = values.take(row_indices)
        return x

    def roots(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each root, its row indices, and a weight array valid only at those indices."""
        for root, parts in self.weights.items():
            weight = np.empty(
                len(self.y), np.result_type(*{part.dtype for _, part in parts})
            )
            for start, part in parts:
                weight[start : start + len(part)] = part
            row_indices = np.concatenate(
                [start + np.flatnonzero(part > 0) for start, part in parts]
            )
            yield root, row_indices, weight

    def chunk(self) -> TrainingChunk:
        """Convert to a training chunk. Every block must have exactly one root."""
        root = np.empty(len(self.y), np.int64)
        weight = np.empty(len(self.y))
        for root_id, parts in self.weights.items():
            for start, part in parts:
                root[start : start + len(part)], weight[start : start + len(part)] = (
                    root_id,
                    part,
                )
        return TrainingChunk(self.x, self.y, np.arange(len(self.y)), root, weight)


def pack_blocks(
    df: DataFrame,
    label_col: str,
    node_format: NodeFormat,
    train_filters: Sequence[Column],
    edges: Sequence[np.ndarray],
) -> DataFrame:
    """Pack `df` into blocks, assigning rows that match `train_filters[i]` to root `i`."""
    n_features = len(node_format.features)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = pa.array(node_format.classes, node_format.label_type)
        for batch in batches:
            labels, *columns = batch.columns
            masks = feature_matrix(columns[n_features:]) == 1
            is_used = masks.any(axis=0)
            x = feature_matrix(columns[:n_features])[:, is_used]
            if not np.isfinite(x).all():
                raise ValueError(
                    "a tree cannot learn from a null, NaN or infinite feature"
                )
            y = pc.index_in(labels.filter(is_used), classes).to_numpy()
            blocks = pack(
                range(len(masks)), masks[:, is_used], node_format.binned(x), y, edges
            )
            yield from (pa.RecordBatch.from_pylist([block]) for block in blocks)

    features = [expr(f"double({quoted(name)})") for name in node_format.features]
    flags = [
        cond.cast("int").alias(f"_trains_{i}") for i, cond in enumerate(train_filters)
    ]
    selected_df = df.select(col(label_col).alias("_label"), *features, *flags)
    return selected_df.mapInArrow(pack_batches, BLOCK_SCHEMA)


def pack(
    roots: Sequence[int],
    weights: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    edges: Sequence[np.ndarray] = (),
) -> Iterator[dict]:
    """Pack rows into blocks, binning by `edges` if given. `weights` has shape (roots, rows)."""
    weights, x, y = _merge_duplicate_rows(weights, x, y)
    bin_dtype = np.min_scalar_type(max(map(len, edges), default=0))
    cells = np.array(list(map(np.searchsorted, edges, x)), bin_dtype).reshape(
        len(edges), len(y)
    )
    return _encode_blocks(roots, weights, x, y, cells)


def pack_active_rows(
    group: BlockGroup, weights: dict[int, np.ndarray], home: np.ndarray
) -> Iterator[dict]:
    """Pack rows that have a nonzero weight for any root in `weights`, without deduplicating.

    Rows are sorted by their `home` key, and each block is tagged with the key of its first row.
    """
    weight_matrix = np.array(list(weights.values()))
    active_rows = np.flatnonzero(weight_matrix.any(axis=0))
    active_rows = active_rows.take(home.take(active_rows).argsort(kind="stable"))
    for start in range(0, len(active_rows), BLOCK_ROWS):
        indices = active_rows[start : start + BLOCK_ROWS]
        block_weights, y, cells = (
            array.take(indices, axis=-1)
            for array in (weight_matrix, group.y, group.cells)
        )
        (block,) = _encode_blocks(
            list(weights), block_weights, group.doubles(indices), y, cells
        )
        yield block | {"home": home[indices[0]]}


def unpack(
    batches: Iterable[pa.RecordBatch], limit: float = BLOCK_GROUP_ROWS
) -> Iterator[BlockGroup]:
    """Decode blocks and concatenate them into groups of about `limit` rows."""
    parts, weights, n_rows = [], {}, 0
    for roots, block_weights, x, y, cells in _decode_blocks(batches):
        if n_rows >= limit:
            yield _concat_blocks(parts, weights)
            weights, n_rows = {}, 0
        for root, weight in zip(roots, block_weights, strict=True):
            weights.setdefault(root, []).append((n_rows, weight))
        parts.append((x, y, cells))
        n_rows += len(y)
    if parts:
        yield _concat_blocks(parts, weights)


def _encode_blocks(
    roots: Sequence[int],
    weights: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    cells: np.ndarray,
) -> Iterator[dict]:
    weights = weights.astype(np.min_scalar_type(int(weights.max(initial=0))))
    for start in range(0, len(y), BLOCK_ROWS):
        row_slice = slice(start, start + BLOCK_ROWS)
        columns = _downcast_features(x[:, row_slice])
        yield {
            "roots": list(roots),
            "weights": weights[:, row_slice].tobytes(),
            "kinds": "".join(column.dtype.char for column in columns),
            "x": b"".join(column.tobytes() for column in columns),
            "y": y[row_slice].astype(_CLASS_DTYPE).tobytes(),
            "cells": cells[:, row_slice].tobytes(),
        }


def _downcast_features(x: np.ndarray) -> list[np.ndarray]:
    """Downcast each feature to the smallest supported dtype that preserves its values."""
    columns = list(x)
    with np.errstate(invalid="ignore", over="ignore", under="ignore"):
        for dtype in reversed(_DOWNCAST_DTYPES):
            downcast = x.astype(dtype)
            for axis in np.flatnonzero((downcast == x).all(axis=1)):
                columns[axis] = downcast[axis]
    return columns


def _decode_columns(packed: pa.Buffer, kinds: str, n_rows: int) -> list[np.ndarray]:
    columns, offset = [], 0
    for dtype in kinds:
        columns.append(np.frombuffer(packed, dtype, n_rows, offset))
        offset += columns[-1].nbytes
    return columns


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the roots, weights, features, labels and bin indices of each block."""
    for batch in batches:
        metadata = [batch[name].to_pylist() for name in ("roots", "kinds")]
        buffers = [
            iter_binary_buffers(batch[name]) for name in ("weights", "x", "y", "cells")
        ]
        for roots, kinds, weights, x, y, cells in zip(*metadata, *buffers, strict=True):
            y = np.frombuffer(y, _CLASS_DTYPE)
            x = _decode_columns(x, kinds, len(y))
            weights = np.frombuffer(
                weights, f"u{weights.size // (len(roots) * len(y))}"
            ).copy()
            cells = np.frombuffer(cells, f"u{max(1, cells.size // (len(x) * len(y)))}")
            yield roots, weights.reshape(-1, len(y)), x, y, cells.reshape(-1, len(y))


def _concat_blocks(parts: list[tuple], weights: dict) -> BlockGroup:
    """Concatenate and clear `parts`, freeing the source batches while the group is in use."""
    block_features, *other_fields = zip(*parts, strict=True)
    y, cells = (np.concatenate(arrays, axis=-1) for arrays in other_fields)
    x = [np.concatenate(chunks) for chunks in zip(*block_features, strict=True)]
    parts.clear()
    return BlockGroup(x, y, cells, weights)


def _merge_duplicate_rows(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Most blocks have too few duplicates. Duplicates share a checksum, so a cheap sort detects this.
    checksums = np.sort(x.view(np.int64).sum(axis=0))
    if np.count_nonzero(checksums[:-1] == checksums[1:]) <= MIN_DEDUP_SAVINGS * len(y):
        return weights, x, y
    buffers = [None, pa.py_buffer(np.vstack([x, y]).T.tobytes())]
    records = pa.Array.from_buffers(
        pa.binary(x.itemsize * (len(x) + 1)), len(y), buffers
    )
    encoded = records.dictionary_encode()
    if len(encoded.dictionary) >= (1 - MIN_DEDUP_SAVINGS) * len(y):
        return weights, x, y
    group_ids = encoded.indices.to_numpy()
    _, first_rows = np.unique(group_ids, return_index=True)
    return (
        np.array([np.bincount(group_ids, w) for w in weights]),
        x[:, first_rows],
        y[first_rows],
    )
