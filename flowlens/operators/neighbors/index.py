"""An exact k-nearest-neighbour join that avoids a cross join of queries and training rows.

Feature space is split into roughly balanced cells, and the training rows are partitioned by cell.
A query first searches its own cell. The k-th distance found there is its *search radius* (`_reach`):
it then probes only the other cells that have a bounding box within that radius. Larger cells mean
fewer queries need these probes.

Skew is handled so that no task is overloaded. If duplicate training points overfill a cell, only
the `k` with the lowest ids are kept, since the rest can never be neighbours. Cells that would still
be too large are hash-partitioned into shards, and a shard with many queries is salted across tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode
from pyspark.sql.types import StructType

from flowlens.functions.sql import finite, quoted
from flowlens.operators.arrays import feature_matrix, release_memory, sample_matrix
from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.neighbors.boxes import Boxes, cut_space
from flowlens.operators.neighbors.distances import EUCLIDEAN, DistanceMetric
from flowlens.operators.neighbors.shard import SearchParams
from flowlens.operators.neighbors.tasks import (
    ShardLayout,
    ShardSearch,
    prepare,
    prepared_schema,
)
from flowlens.operators.salting import salted_cogroup
from flowlens.runtime import by_number, checkpoint, run_concurrently, cores, share

_SAMPLE_ROWS_PER_CELL = 16
_MIN_SAMPLE_ROWS = 2048
# With few sampled rows per cell, the largest of many cells is about twice the target size.
_BALANCING_ROWS_PER_CELL = 256
_MAX_BALANCING_ROWS = 1 << 19
_MAX_BOXES_PER_SHARD = 64
_MIN_APPROXIMATE_CELLS = 8


@dataclass(frozen=True)
class IndexLimits:
    """Memory limits, which never affect exact search results. `max_cells` caps both the sample
    used to build the cells and the number of broadcast bounding boxes."""

    shard_rows: int = 250_000
    max_cells: int = 1 << 17
    slice_rows: int = 250_000
    slice_neighbors: int = 2_500_000


DEFAULT_LIMITS = IndexLimits()


def with_neighbors(
    queries: DataFrame,
    train: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    k: int = 5,
    metric: DistanceMetric = EUCLIDEAN,
    epsilon: float = 0.0,
    limits: IndexLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build an index, run `NeighborIndex.search` once and checkpoint the result."""
    with NeighborIndex(
        train, id_column, features, label, k, metric, epsilon, limits
    ) as index:
        return checkpoint(index.search(queries))


def explode_neighbors(results: DataFrame, id_column: str) -> DataFrame:
    """Explode search results into one row per (query, neighbour) pair, ranked from 1."""
    return results.select(
        col(id_column).alias("query_id"), posexplode("neighbors")
    ).selectExpr(
        "query_id", "pos + 1 AS neighbor_rank", "col.id AS neighbor_id", "col.distance"
    )


class NeighborIndex:
    """A partitioned index of training rows, built once and cached until `close` is called.

    With `epsilon` above 0 the search is approximate: it prunes regions that could improve the k-th
    distance by at most a factor of `1 + epsilon` (Arya et al., 1998), so every returned distance is
    within that factor of the true one. In this mode the cells depend only on the data, and pruning
    is independent for each query.
    """

    def __init__(
        self,
        train: DataFrame,
        id_column: str,
        features: Sequence[str],
        label: str,
        k: int = 5,
        metric: DistanceMetric = EUCLIDEAN,
        epsilon: float = 0.0,
        limits: IndexLimits = DEFAULT_LIMITS,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.features = tuple(features)
        self.k = k
        self._metric = metric
        self._limits = limits
        self._axes = [f"_x{axis}" for axis in range(len(features))]
        spark, n_train = train.sparkSession, train.count()
        min_shards = _MIN_APPROXIMATE_CELLS if epsilon else 2 * cores(spark)
        n_shards = max(min_shards, math.ceil(n_train / limits.shard_rows))
        n_cells = min(n_shards, limits.max_cells)
        self._shards_per_cell = math.ceil(n_shards / n_cells)
        sample = sample_matrix(
            train, features, _choose_sample_size(n_cells, epsilon), n_train, id_column
        )
        self._cells, is_skewed = _partition_into_cells(sample, n_cells, metric)
        self._shared_cells = share(spark, self._cells)
        # A task retains one shard's results as it starts the next, so only small shards share one.
        total_shards = (
            int(np.count_nonzero(self._cells.axis == LEAF)) * self._shards_per_cell
        )
        self._partitions = (
            total_shards if n_train > cores(spark) * limits.shard_rows else cores(spark)
        )

        id_label_exprs = (
            f"bigint({quoted(id_column)}) AS _id",
            f"{quoted(label)} AS _label",
        )
        points = train.selectExpr(*id_label_exprs, *self._coordinates())
        if is_skewed:
            row_num = expr(
                f"row_number() OVER (PARTITION BY {', '.join(self._axes)} ORDER BY _id)"
            )
            points = (
                points.withColumn("_copy", row_num)
                .filter(f"_copy <= {k}")
                .drop("_copy")
            )
        sharded_df = self._by_shard(points.withColumn("_shard", self._shard("_id")))
        self._search = SearchParams(k, metric, epsilon)
        self._n_boxes = min(max(limits.max_cells // n_shards, 1), _MAX_BOXES_PER_SHARD)
        self._label_type = points.schema["_label"].dataType.simpleString()
        build_shard = partial(prepare, self._search, self._axes, self._n_boxes)

        def prepare_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from build_shard(batches).to_batches()
            release_memory()

        self._shards = (
            sharded_df.groupBy("_shard")
            .applyInArrow(prepare_shard, prepared_schema(self._label_type))
            .transform(self._by_shard)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def __enter__(self) -> "NeighborIndex":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        self._shards.unpersist()

    def search(self, queries: DataFrame) -> DataFrame:
        """Replace each query's feature columns with `neighbors`, its `k` nearest training rows.

        Neighbours are structs of `distance`, `id` and `label`, sorted by distance and then by id.
        `neighbors` is null for a query with a null, NaN or infinite feature.
        """
        passthrough = [name for name in queries.columns if name not in self.features]
        usable_sql = " AND ".join(map(finite, self._axes))
        sharded_df = (
            queries.selectExpr(*map(quoted, passthrough), *self._coordinates())
            .selectExpr(
                "*",
                f"{usable_sql} AS _usable",
                "monotonically_increasing_id() AS _query",
            )
            .withColumn("_shard", self._shard(", ".join(self._axes)))
        )
        jobs = partial(checkpoint, sharded_df), lambda: self._map
        checkpointed_df, _ = run_concurrently(queries.sparkSession, *jobs)
        distance_sql = self._metric.finish_sql.format("n.distance")
        neighbor_sql = (
            f"named_struct('distance', {distance_sql}, 'id', n.id, 'label', n.label)"
        )
        return (
            self._nearest(checkpointed_df.filter("_usable"), passthrough)
            .selectExpr(
                *map(quoted, passthrough),
                f"transform(_found, n -> {neighbor_sql}) AS neighbors",
            )
            .union(
                checkpointed_df.filter("NOT _usable").selectExpr(
                    *map(quoted, passthrough), "NULL"
                )
            )
        )

    def _nearest(self, queries: DataFrame, passthrough: list[str]) -> DataFrame:
        task = ShardSearch(self._axes, self._search, self._map)
        columns = [*passthrough, "_query", *self._axes]
        visits_ddl = "_visits array<struct<shard: int, bound: double>>"
        # The home shard yields k neighbours per query, all held in memory until the slice finishes.
        slice_rows = min(
            self._limits.slice_rows, max(1, self._limits.slice_neighbors // self.k)
        )
        results = checkpoint(
            self._on_shards(queries, task.at_home, slice_rows, columns, visits_ddl)
        )
        if n_early := self._metric.early_visits:
            remaining_sql = f"filter(_visits, (v, n) -> n >= {n_early} AND v.bound <= {self._reach})"
            results = self._visited(results, task, f"slice(_visits, 1, {n_early})")
            results = checkpoint(results.withColumn("_visits", expr(remaining_sql)))
        return self._visited(results, task, "_visits")

    def _visited(
        self, results: DataFrame, task: ShardSearch, visits_sql: str
    ) -> DataFrame:
        """Probe the shards in `visits_sql` and merge their candidates into each query's top k.

        Each probe adds at most k candidates, all within the query's search radius.
        """
        probes = results.selectExpr(
            "_query",
            *self._axes,
            f"{self._reach} AS _reach",
            f"nvl(get(_found, {self.k - 1}).id, {2**63 - 1}) AS _reach_id",
            f"explode({visits_sql}.shard) AS _shard",
        )
        candidates = (
            self._on_shards(probes, task.on_visit, self._limits.slice_rows, ["_query"])
            .filter("size(_found) > 0")
            .groupBy("_query")
            .agg(expr("flatten(collect_list(_found)) AS _closer"))
        )
        top_k = expr(
            f"coalesce(slice(sort_array(_found || _closer), 1, {self.k}), _found)"
        )
        probed_df = results.filter("size(_visits) > 0").join(
            candidates, "_query", "left"
        )
        updated_df = probed_df.withColumn("_found", top_k).drop("_closer")
        return results.filter("size(_visits) = 0").unionByName(updated_df)

    @property
    def _reach(self) -> str:
        return f"nvl(get(_found, {self.k - 1}).distance, double('inf'))"

    def _on_shards(
        self,
        probes: DataFrame,
        search_fn: Callable[..., pa.Table],
        slice_rows: int,
        passthrough: list[str],
        *extra_ddl: str,
    ) -> DataFrame:
        """Cogroup the probes with their cached shards and apply `search_fn`.

        The output has the `passthrough` columns, `_found` and the fields in `extra_ddl`.
        """
        found_ddl = f"_found array<struct<distance: double, id: bigint, label: {self._label_type}>>"
        fields = [probes.schema[name] for name in passthrough]
        fields += StructType.fromDDL(", ".join([found_ddl, *extra_ddl])).fields
        return salted_cogroup(
            probes,
            self._shards,
            ["_shard"],
            partial(search_fn, passthrough),
            StructType(fields).toNullable(),
            slice_rows,
            self._by_shard,
        )

    def _coordinates(self) -> list[str]:
        pairs = zip(self.features, self._axes, strict=True)
        return [f"double({quoted(name)}) AS {axis}" for name, axis in pairs]

    def _by_shard(self, df: DataFrame) -> DataFrame:
        return by_number(df, "_shard", self._partitions)

    def _shard(self, hash_key: str) -> Column:
        cells = self._shared_cells

        @arrow_udf("bigint")
        def assign_cell(*columns: pa.Array) -> pa.Array:
            leaf = cells.value.descend(
                feature_matrix(columns), np.zeros(len(columns[0]))
            )
            return pa.array(cells.value.leaf_numbers[leaf])

        bucket = expr(f"pmod(xxhash64({hash_key}), {self._shards_per_cell})")
        return (assign_cell(*self._axes) * self._shards_per_cell + bucket).cast("int")

    @cached_property
    def _map(self) -> Broadcast:
        """The broadcast shard bounding boxes. Computing them also materializes the shard cache."""
        shards = (
            self._shards.select("_shard", "_first_id", "_outline")
            .toArrow()
            .sort_by("_shard")
        )
        if shards["_outline"].null_count:
            raise ValueError("a training row has a null, NaN or infinite feature")
        leaves = np.flatnonzero(self._cells.axis == LEAF)
        shard_ids = shards["_shard"].to_numpy()
        values = shards["_outline"].combine_chunks().flatten().to_numpy()
        bounds = values.reshape(-1, 2, len(self._axes), self._n_boxes).transpose(
            1, 2, 0, 3
        )
        n_shards = len(leaves) * self._shards_per_cell
        all_bounds = np.zeros((2, len(self._axes), n_shards, self._n_boxes))
        all_bounds[:, :, shard_ids] = bounds
        cells, starts = np.unique(shard_ids // self._shards_per_cell, return_index=True)
        boxes = Boxes.around(
            self._cells,
            leaves[cells],
            np.minimum.reduceat(bounds[0].min(axis=2), starts, axis=1),
            np.maximum.reduceat(bounds[1].max(axis=2), starts, axis=1),
            np.minimum.reduceat(shards["_first_id"].to_numpy(), starts),
        )
        return share(
            self._shards.sparkSession,
            ShardLayout(boxes, self._shards_per_cell, all_bounds),
        )


def _choose_sample_size(n_cells: int, epsilon: float) -> int:
    """Return the number of rows to sample for building the cells.

    Only exact searches sample extra rows to balance the cells, since approximate results depend on
    the cell boundaries.
    """
    min_rows = max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_CELL * n_cells)
    return (
        min_rows
        if epsilon
        else max(min_rows, min(_BALANCING_ROWS_PER_CELL * n_cells, _MAX_BALANCING_ROWS))
    )


def _partition_into_cells(
    sample: np.ndarray, n_cells: int, metric: DistanceMetric
) -> tuple[AxisSplits, bool]:
    """Return the cell splits for a sample, and whether duplicate points would overfill a cell."""
    cell_size = math.ceil(sample.shape[1] / n_cells)
    # Sort the sample so that floating-point rounding of the means is independent of row order.
    tree = cut_space(sample[:, np.lexsort(sample)], cell_size, metric)
    return tree.splits, tree.size[tree.splits.axis == LEAF].max() > cell_size
