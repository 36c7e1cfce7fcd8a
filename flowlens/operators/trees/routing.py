"""Three strategies for routing rows through trees, chosen by node table size. See also `crown`.

The `_tree` column selects each row's tree. Routing produces a `leaf` and a `prediction`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from flowlens.functions.sql import double_literal, quoted
from flowlens.operators.arrays import feature_matrix
from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.columns import union_all
from flowlens.operators.salting import salted_cogroup
from flowlens.operators.trees.nodes import DepthBand
from flowlens.runtime import by_number, checkpoint

ROUTER_COLUMNS = ("tree", "node", "depth", "feature", "threshold", "prediction")


@dataclass(frozen=True)
class Router:
    """Routes rows through in-memory nodes, from the shallowest level to at most the deepest."""

    nodes: pa.Table
    splits: AxisSplits
    n_entries: int

    @classmethod
    def of(cls, nodes: pa.Table, features: Sequence[str]) -> "Router":
        level_order = [(name, "ascending") for name in ("depth", "tree", "node")]
        nodes = nodes.sort_by(level_order).combine_chunks()
        depth = nodes["depth"].to_numpy()
        axis = (
            pc.index_in(nodes["feature"], pa.array(features)).fill_null(LEAF).to_numpy()
        )
        axis = np.where(depth == depth[-1], LEAF, axis)
        splits = AxisSplits.breadth_first(axis, nodes["threshold"].to_numpy())
        return cls(nodes, splits, np.count_nonzero(depth == depth[0]))

    @classmethod
    def collect(cls, nodes: DataFrame, features: Sequence[str]) -> "Router":
        """Build a router by collecting `nodes` to the driver. The caller must check its size."""
        return cls.of(nodes.select(*ROUTER_COLUMNS).toArrow(), features)

    def exits(
        self, x: np.ndarray, key: str, start_keys: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        """Return the node each row reaches and, if that node is a leaf, its prediction.

        Row `i` starts at the node whose `key` column equals `start_keys[i]`. Both results are
        null if no node matches.
        """
        start_idx = pc.index_in(start_keys, self.nodes[key][: self.n_entries])
        end_idx = self.splits.descend(x, start_idx.fill_null(0).to_numpy())
        node_idx = pc.if_else(start_idx.is_valid(), end_idx, None)
        node, feature, label = (
            self.nodes[name].chunk(0).take(node_idx)
            for name in ("node", "feature", "prediction")
        )
        return node, pc.if_else(feature.is_null(), label, None)


def route_by_expression(router: Router, features: Sequence[str]) -> Column:
    """Compile one small tree into nested SQL conditionals that run in Spark's generated code."""
    splits = router.splits

    def to_sql(node: int) -> str:
        if splits.axis[node] == LEAF:
            return str(node)
        cond = f"{quoted(features[splits.axis[node]])} <= {double_literal(splits.threshold[node])}"
        return (
            f"if({cond}, {to_sql(splits.left[node])}, {to_sql(splits.left[node] + 1)})"
        )

    labels = router.nodes["prediction"].chunk(0).dictionary_encode()
    outcomes = ", ".join(
        f"named_struct('leaf', '{node}', 'class', {label})"
        for node, label in zip(router.nodes["node"], labels.indices, strict=True)
    )
    outcome = expr(f"array({outcomes})[{to_sql(0)}]")
    prediction = lit(labels.dictionary.to_pylist())[outcome["class"]]
    return struct(outcome["leaf"], prediction)


def route_by_broadcast(
    router: Broadcast, features: Sequence[str], outcome_type: str
) -> Column:
    """Route Arrow batches through broadcast trees without a shuffle. Trees must fit in memory."""

    @arrow_udf(outcome_type)
    def route(tree_ids: pa.Array, *columns: pa.Array) -> pa.Array:
        outcomes = router.value.exits(feature_matrix(columns), "tree", tree_ids)
        return pa.StructArray.from_arrays(outcomes, ["leaf", "prediction"])

    return route("_tree", *(expr(f"double({quoted(name)})") for name in features))


def by_bands(
    rows: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    bands: Sequence[DepthBand],
    slice_rows: int,
) -> DataFrame:
    """Route rows through trees of any size by cogrouping pending rows with each band's subtrees.

    A pending row has a null `prediction`. Its `leaf` column holds its current node, which must be
    on the top level of the first band.
    """
    schema = rows.schema.toNullable()
    route = partial(_route_through_band, tuple(features), rows.columns)
    is_pending = expr("prediction IS NULL AND leaf IS NOT NULL")
    finished_dfs = []
    for band in bands:
        rows = checkpoint(rows)
        finished_dfs.append(rows.filter(~is_pending))
        pending_df = band.with_pieces(rows.filter(is_pending), "leaf", "_tree")
        band_df = nodes.filter(col("depth").between(band.top, band.stop)).select(
            *ROUTER_COLUMNS
        )
        subtrees_df = band.with_pieces(band_df, "node", "tree")
        repartition = partial(by_number, column="_bucket", n_groups=band.n_buckets)
        rows = salted_cogroup(
            pending_df,
            repartition(subtrees_df),
            ["_bucket"],
            route,
            schema,
            slice_rows,
            repartition,
        )
    return union_all([*finished_dfs, rows])


def _route_through_band(
    features: Sequence[str], columns: Sequence[str], rows: pa.Table, nodes: pa.Table
) -> pa.Table:
    x = feature_matrix(rows.select(features).columns)
    subtree_keys = rows["_piece"].combine_chunks()
    leaf, prediction = Router.of(nodes, features).exits(x, "_piece", subtree_keys)
    passthrough_cols = {name: rows[name] for name in columns}
    return pa.table(passthrough_cols | {"leaf": leaf, "prediction": prediction})
