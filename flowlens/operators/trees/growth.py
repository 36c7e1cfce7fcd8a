"""Train any number of exact Gini decision trees using shared scans.

Roots and other large nodes are split level by level across the cluster. Once a node's row count is
small enough, its rows are shuffled to a single task that builds the rest of its subtree (as in
PLANET, Panda et al., 2009).

Spark ML's decision tree is unsuitable here: it only evaluates binned thresholds, stops at depth 30
and at zero-gain splits, merges sibling leaves, and keeps all nodes in one process.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, lit
from pyspark.sql.pandas.types import to_arrow_type

from flowlens.operators.arrays import sample_matrix
from flowlens.operators.classes import aggregate_by_class
from flowlens.operators.trees.blocks import pack_blocks
from flowlens.operators.trees.model import TreeModel
from flowlens.operators.trees.nodes import ROOT, NodeFormat, StoppingCriteria
from flowlens.operators.trees.search import SplitSearch
from flowlens.operators.trees.subtrees import MAX_ROWS
from flowlens.operators.trees.waves import TreeGrower, Node, Wave
from flowlens.runtime import checkpoint, cores, create_local_dataframe, small_batches

_MIN_TASK_ROWS = 64_000
_SAMPLE_ROWS_PER_CELL = 32
_SPAN_COUNTS = 2_000_000


@dataclass(frozen=True)
class GrowthLimits:
    """Memory limits that control how work is distributed. They never affect the fitted tree."""

    task_rows: int = 400_000
    exact_rows: int = 4_000
    first_cells: int = 128
    wave_levels: int = 6
    wave_roots: int = 1024


DEFAULT_LIMITS = GrowthLimits()


def fit_tree(
    train: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_depth: int | None = None,
    edges: Sequence[np.ndarray] | None = None,
    min_errors: int = 1,
    limits: GrowthLimits = DEFAULT_LIMITS,
) -> TreeModel:
    """Fit one tree on integer or string labels until its leaves are pure or reach `max_depth`.

    Each node uses the midpoint threshold that minimizes Gini impurity, even with zero gain. Ties are
    broken by feature order, then by lowest threshold. If `edges` from `compute_bin_edges` are given,
    only those thresholds are evaluated, which takes one pass per level instead of two or more.
    Nodes that misclassify fewer than `min_errors` rows are not split.
    """
    return fit_trees(
        train, features, label_col, [lit(True)], max_depth, edges, min_errors, limits
    )


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    train_filters: Sequence[Column],
    max_depth: int | None = None,
    edges: Sequence[np.ndarray] | None = None,
    min_errors: int = 1,
    limits: GrowthLimits = DEFAULT_LIMITS,
) -> TreeModel:
    """Fit several trees as in `fit_tree`, training tree `i` on rows matching `train_filters[i]`."""
    node_format, search, blocks_df, roots = _prepare_training(
        df, features, label_col, train_filters, edges, limits
    )
    depth = math.inf if max_depth is None else max_depth
    # Use smaller tasks than memory allows when that improves parallelism.
    rows_per_core = sum(root.n_rows for root in roots) // cores(df.sparkSession)
    task_rows = min(
        limits.task_rows, MAX_ROWS // 2, max(_MIN_TASK_ROWS, 2 * rows_per_core)
    )
    wave_limits = task_rows, limits.wave_levels, limits.wave_roots
    grower = TreeGrower(
        node_format, search, StoppingCriteria(depth, min_errors), *wave_limits
    )
    with small_batches(df.sparkSession):
        nodes_df = grower.grow(blocks_df, roots)
    max_nodes = sum(max(0, 2 * min(root.n_rows, 2**depth) - 1) for root in roots)
    return TreeModel(nodes_df, tuple(features), node_format.classes, max_nodes)


def find_root_splits(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    train_filters: Sequence[Column],
    per_feature: bool = False,
    limits: GrowthLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the root split that `fit_trees` would choose for each tree, without fitting the rest.

    `impurity` is the weighted mean Gini index of the two children. With `per_feature`, return the
    best split for every non-constant feature, ranked from 1 in the `place` column.
    """
    _, search, blocks_df, roots = _prepare_training(
        df, features, label_col, train_filters, None, limits
    )
    trees = [
        root.tree for root in roots if (root.n_rows if per_feature else root.n_errors)
    ]
    with small_batches(df.sparkSession):
        best_splits = search.best_splits(
            blocks_df, Wave(roots).splits(), trees, per_feature
        )
    ranked_splits = [
        (
            tree,
            features[s.axis],
            s.threshold,
            float(s.impurity / sum(s.sizes)),
            *s.sizes,
            rank,
        )
        for tree in trees
        for rank, s in enumerate(
            sorted(split for root, split in best_splits if root == tree), 1
        )
    ]
    return create_local_dataframe(
        df.sparkSession,
        ranked_splits,
        "tree int, feature string, threshold double, impurity double, "
        "n_left bigint, n_right bigint, place int",
    )


class _TrainingState(NamedTuple):
    node_format: NodeFormat
    search: SplitSearch
    blocks: DataFrame
    roots: list[Node]


def _prepare_training(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    train_filters: Sequence[Column],
    edges: Sequence[np.ndarray] | None,
    limits: GrowthLimits,
) -> _TrainingState:
    class_counts = aggregate_by_class(
        df, label_col, array(*map(count_if, train_filters), count("*"))
    )
    n_rows = sum(counts[-1] for counts in class_counts.values())
    classes = tuple(name for name, counts in class_counts.items() if any(counts[:-1]))
    tree_counts = (
        [class_counts[name][tree] for name in classes]
        for tree in range(len(train_filters))
    )
    roots = [
        Node(tree, ROOT, counts, sum(counts)) for tree, counts in enumerate(tree_counts)
    ]
    label_type = to_arrow_type(df.schema[label_col].dataType)
    node_format = NodeFormat(tuple(features), classes, label_type, edges)
    if edges is None:
        initial_edges = _estimate_quantile_edges(
            df, features, n_rows, limits.first_cells
        )
    else:
        initial_edges = [
            np.arange(len(feature_edges), dtype=np.float64) for feature_edges in edges
        ]
    blocks_df = checkpoint(
        pack_blocks(df, label_col, node_format, train_filters, initial_edges)
    )
    exact_rows = min(limits.exact_rows, _SPAN_COUNTS // max(1, len(classes)))
    search = SplitSearch(initial_edges, len(classes), exact_rows)
    return _TrainingState(node_format, search, blocks_df, roots)


def _estimate_quantile_edges(
    df: DataFrame, features: Sequence[str], n_rows: int, cells: int
) -> list[np.ndarray]:
    """Estimate bin edges from sample quantiles. They only guide the search, which counts all rows."""
    sample = np.sort(sample_matrix(df, features, _SAMPLE_ROWS_PER_CELL * cells, n_rows))
    edges = []
    for quantiles in sample[:, :: max(1, sample.shape[1] // cells)]:
        values, counts = np.unique(quantiles, return_counts=True)
        # Give each frequent value (e.g. a well-known port) its own bin, which needs no refinement.
        edges.append(np.union1d(values, np.nextafter(values[counts > 1], -np.inf)))
    return edges
