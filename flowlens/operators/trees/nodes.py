"""The node table, which is the canonical storage format for trees.

A node is identified by its path: 'T' for the root, plus 'L' (value <= threshold) or 'R' for each
level. An ancestor's path is therefore a prefix, and most tree traversals reduce to a group-by.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from flowlens.operators.arrays import run_starts
from flowlens.operators.axis_splits import LEAF

ROOT = "T"
DIRECTIONS = ("L", "R")


def parent_path() -> Column:
    """Return the parent path of the `node` column, or an empty string for the root."""
    return expr("left(node, length(node) - 1)")


def with_child_stats(nodes: DataFrame, condition: Column) -> DataFrame:
    """Return the internal nodes matching `condition`, joined with their children's statistics.

    Adds `counts_<direction>` and `impurity_<direction>` for each child.
    """
    splits_df = nodes.where(isnotnull("feature") & condition)
    splits_df = splits_df.select("tree", "node", "depth", "feature", "n_rows", "gini")
    for direction in DIRECTIONS:
        children_df = nodes.where(col("node").endswith(direction)).select(
            "tree",
            parent_path().alias("node"),
            col("class_counts").alias(f"counts_{direction}"),
            expr(f"gini * n_rows AS impurity_{direction}"),
        )
        splits_df = splits_df.join(children_df, ["tree", "node"])
    return splits_df


class StoppingCriteria(NamedTuple):
    """Stop splitting at `max_depth`, or when a node misclassifies fewer than `min_errors` rows."""

    max_depth: float = math.inf
    min_errors: int = 1

    def allows(
        self, depth: np.ndarray | int, n_errors: np.ndarray | int
    ) -> np.ndarray | bool:
        return (depth < self.max_depth) & (n_errors >= max(self.min_errors, 1))


class DepthBand(NamedTuple):
    """The depth range `top` to `stop`, used to partition trees too large for one process.

    Each subtree within a band has fewer than 2 ** (levels + 1) nodes, regardless of tree shape.
    Most subtrees are tiny, so they are hashed into buckets of that size and processed per bucket.
    """

    top: int
    stop: int
    n_buckets: int

    def with_pieces(
        self, df: DataFrame, path_col: str, tree_expr: str = "0"
    ) -> DataFrame:
        """Add the subtree key `_piece`, derived from `path_col`, and its hash bucket `_bucket`."""
        keyed_df = df.withColumn(
            "_piece", expr(f"{tree_expr} || left({path_col}, {self.top + 1})")
        )
        bucket = expr(f"int(pmod(xxhash64(_piece), {self.n_buckets}))")
        return keyed_df.withColumn("_bucket", bucket)


class NodeArrays(NamedTuple):
    """Nodes as parallel arrays. Class counts are sparse: node `i` uses the next `n_classes[i]`
    entries of `class_index` and `class_count`, in ascending class order."""

    tree: np.ndarray
    path: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    n_classes: np.ndarray
    class_index: np.ndarray
    class_count: np.ndarray


@dataclass(frozen=True)
class NodeFormat:
    """Decodes feature and class indices into the names and labels used in the node table.

    If `edges` is set, trees are trained on bin indices and thresholds are mapped back to bin edges.
    """

    features: tuple[str, ...]
    classes: tuple
    label_type: pa.DataType
    edges: Sequence[np.ndarray] | None = None

    @property
    def arrow_schema(self) -> pa.Schema:
        return pa.schema(
            {
                "tree": pa.int32(),
                "node": pa.string(),
                "depth": pa.int32(),
                "feature": pa.string(),
                "threshold": pa.float64(),
                "n_rows": pa.int64(),
                "class_counts": pa.map_(self.label_type, pa.int64()),
                "gini": pa.float64(),
                "prediction": self.label_type,
            }
        )

    @property
    def schema(self) -> StructType:
        return from_arrow_schema(self.arrow_schema)

    def binned(self, x: np.ndarray) -> np.ndarray:
        """Convert `x`, of shape (n_features, n_rows), to bin indices if `edges` is set."""
        if self.edges is None:
            return x
        return np.array(list(map(np.searchsorted, self.edges, x)), np.float64)

    def table(self, nodes: NodeArrays) -> pa.Table:
        starts = run_starts(nodes.n_classes)
        node_idx = np.repeat(np.arange(len(starts)), nodes.n_classes)
        n_rows = np.add.reduceat(nodes.class_count, starts)
        sum_squares = np.add.reduceat(
            np.square(nodes.class_count, dtype=np.float64), starts
        )
        majority_idx = np.lexsort((-nodes.class_count, node_idx))[starts]
        labels = pa.array(self.classes, self.label_type).take(nodes.class_index)
        offsets = np.append(starts, len(node_idx)).astype(np.int32)
        is_leaf = nodes.axis == LEAF
        threshold = nodes.threshold.copy()
        for axis, edges in enumerate(self.edges or []):
            threshold[nodes.axis == axis] = edges[
                threshold[nodes.axis == axis].astype(int)
            ]
        columns = [
            nodes.tree,
            nodes.path,
            [len(path) - 1 for path in nodes.path],
            pa.array(self.features).take(pa.array(nodes.axis, mask=is_leaf)),
            pa.array(threshold, mask=is_leaf),
            n_rows,
            pa.MapArray.from_arrays(offsets, labels, nodes.class_count),
            1 - sum_squares / np.square(n_rows, dtype=np.float64),
            labels.take(majority_idx),
        ]
        return pa.table(columns, schema=self.arrow_schema)
