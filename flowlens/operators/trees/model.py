"""Trained decision tree model with prediction and persistence."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from flowlens.functions.sql import finite, quoted
from flowlens.operators.trees import routing
from flowlens.operators.trees.crown import Crown, route_by_subtrees
from flowlens.operators.trees.nodes import DepthBand
from flowlens.runtime import cores, create_local_dataframe, share
from flowlens.sources.filesystem import literal

_METADATA_SCHEMA = "features array<string>, classes string, max_nodes bigint"
_PREDICTION_COLUMNS = ("leaf", "prediction")


@dataclass(frozen=True)
class RoutingLimits:
    """Size thresholds that select the routing strategy. All strategies give the same result."""

    expression_nodes: int = 128
    broadcast_nodes: int = 250_000
    band_levels: int = 16
    slice_rows: int = 500_000


DEFAULT_LIMITS = RoutingLimits()


@dataclass(frozen=True)
class TreeModel:
    """One or more decision trees.

    Nodes are stored in a DataFrame because a fully grown tree scales with its training data.
    `nodes` has the columns `tree`, `node`, `depth`, `feature`, `threshold` (both null for leaves),
    `n_rows`, `class_counts`, `gini` and `prediction`, and at most `max_nodes` rows.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    classes: tuple
    max_nodes: int

    @property
    def is_empty(self) -> bool:
        """Whether the model was trained on an empty dataset."""
        return not self.classes

    @cached_property
    def level_sizes(self) -> list[int]:
        """The number of nodes at each depth."""
        return [n for _, n in sorted(self.nodes.groupBy("depth").count().collect())]

    def bands(self, levels: int, min_depth: int = 0) -> list[DepthBand]:
        """Return depth bands of height `levels` that cover all splits from `min_depth` down."""
        sizes = self.level_sizes
        min_buckets = cores(self.nodes.sparkSession)
        return [
            DepthBand(
                depth,
                depth + levels,
                max(min_buckets, sum(sizes[depth:][:levels]) >> levels),
            )
            for depth in range(min_depth, len(sizes) - 1, levels)
        ]

    def tree(self, tree_id: int) -> "TreeModel":
        """Return the given tree as a single-tree model."""
        nodes = self.nodes.filter(col("tree") == tree_id).withColumn("tree", lit(0))
        return TreeModel(nodes, self.features, self.classes, self.max_nodes)

    def rereads_rows(self, limits: RoutingLimits = DEFAULT_LIMITS) -> bool:
        """Return whether `predict` may scan its input twice. If so, persist costly inputs first."""
        return not self._has_at_most(limits.broadcast_nodes)

    def predict(
        self,
        df: DataFrame,
        tree: Column | None = None,
        limits: RoutingLimits = DEFAULT_LIMITS,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add the `leaf` that each row reaches and its `prediction`.

        Both are null for a row with a null, NaN or infinite feature. In a multi-tree model, `tree`
        selects the tree for each row. A model trained on an empty dataset returns no rows.
        Pass the output `columns` to avoid shuffling unused columns when the model is large.
        """
        df = df.withColumn("_tree", lit(0) if tree is None else tree)
        output_cols = ["*"] if columns is None else list(map(quoted, columns))
        if self.is_empty:
            routed_df = self._with_outcome(df.filter("false"), lit(None))
        elif not self._has_at_most(limits.broadcast_nodes):
            required_cols = {"_tree", *self.features, *(columns or df.columns)}
            projected_df = df.drop(
                *(name for name in df.columns if name not in required_cols)
            )
            routed_df = self._routed_by_shuffle(projected_df, limits, output_cols)
        elif tree is None and self._router.nodes.num_rows <= limits.expression_nodes:
            routed_df = self._with_outcome(
                df, routing.route_by_expression(self._router, self.features)
            )
        else:
            routed_df = self._routed_by_broadcast(df, self._shared_router)
        return routed_df.drop("_tree").select(output_cols)

    def save(self, path: str) -> None:
        """Write the nodes, then the metadata, whose presence marks the save as complete."""
        self.nodes.write.parquet(f"{path}/nodes")
        records = [(list(self.features), json.dumps(self.classes), self.max_nodes)]
        metadata_df = create_local_dataframe(
            self.nodes.sparkSession, records, _METADATA_SCHEMA
        )
        metadata_df.write.json(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        path = literal(path)
        features, classes, max_nodes = spark.read.json(
            f"{path}/metadata", _METADATA_SCHEMA
        ).first()
        nodes = spark.read.parquet(f"{path}/nodes")
        return cls(nodes, tuple(features), tuple(json.loads(classes)), max_nodes)

    def _has_at_most(self, n_nodes: int) -> bool:
        return self.max_nodes <= n_nodes or sum(self.level_sizes) <= n_nodes

    @cached_property
    def _router(self) -> routing.Router:
        return routing.Router.collect(self.nodes, self.features)

    @cached_property
    def _shared_router(self) -> Broadcast:
        return share(self.nodes.sparkSession, self._router)

    @property
    def _outcome_type(self) -> str:
        return (
            f"struct<leaf: string, prediction: {dict(self.nodes.dtypes)['prediction']}>"
        )

    def _routed_by_broadcast(self, df: DataFrame, router: Broadcast) -> DataFrame:
        outcome = routing.route_by_broadcast(router, self.features, self._outcome_type)
        return self._with_outcome(df, outcome)

    def _routed_by_shuffle(
        self, df: DataFrame, limits: RoutingLimits, output_cols: list[str]
    ) -> DataFrame:
        """Route with one shuffle, or one per band if even the `Crown` is too large to broadcast."""
        crown = Crown.collect(self.nodes, self.features, limits.broadcast_nodes)
        if crown is None:
            return self._routed_in_bands(df, limits)
        schema = self._with_outcome(df, lit(None)).select(output_cols).schema
        return route_by_subtrees(df, self.nodes, crown, schema, limits.slice_rows)

    def _routed_in_bands(self, df: DataFrame, limits: RoutingLimits) -> DataFrame:
        """Broadcast as many top levels as fit, then shuffle rows through the remaining bands."""
        n_top_levels = sum(
            n <= limits.broadcast_nodes for n in accumulate(self.level_sizes)
        )
        max_depth = max(0, n_top_levels - 1)
        router = routing.Router.collect(
            self.nodes.filter(f"depth <= {max_depth}"), self.features
        )
        partial_df = self._routed_by_broadcast(df, share(df.sparkSession, router))
        bands = self.bands(limits.band_levels, max_depth)
        return routing.by_bands(
            partial_df, self.nodes, self.features, bands, limits.slice_rows
        )

    def _with_outcome(self, df: DataFrame, outcome: Column) -> DataFrame:
        all_finite = " AND ".join(finite(quoted(name)) for name in self.features)
        temp_cols = {
            "_outcome": outcome.cast(self._outcome_type),
            "_usable": expr(all_finite),
        }
        fields = {
            name: expr(f"if(_usable, _outcome.{name}, NULL)")
            for name in _PREDICTION_COLUMNS
        }
        return df.withColumns(temp_cols).withColumns(fields).drop(*temp_cols)
