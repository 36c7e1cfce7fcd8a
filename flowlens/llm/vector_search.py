"""Exact cosine top-k search using a block matrix join with int8 quantization and error bounds.

Both sides are hash-partitioned into bounded blocks, and each task compares one query block with
one candidate block. Dot products of int8 codes give lower and upper bounds on each cosine. Only
pairs whose upper bound can reach a query's top `k` are rescored in float64, so recall is 1.

Query blocks run sequentially, so the shuffle files on disk hold at most one of them at a time.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from flowlens.llm.frames import (
    KeyedTable,
    Workspace,
    materialize_sequentially,
    choose_partition_count,
)
from flowlens.llm.words import run_bounds
from flowlens.operators.arrays import positions_in_runs
from flowlens.runtime import cores

# Number of vector components per block and per rescoring batch.
BLOCK_VALUES = 4_000_000
RECOMPUTED_VALUES = 1_000_000
# Tile dimensions for a single matrix multiplication.
TILE_QUERIES, TILE_CANDIDATES = 256, 8_192

_MAX_QUANTIZED_VALUE = 127
# Sentinel lower than any cosine similarity.
_NO_SCORE = -2.0
# Allows for rounding error in the bounds themselves, which are stored as float32.
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class _QuantizedBlock(NamedTuple):
    """Approximates unit vectors as `scales * codes`, with residual norms bounded by `errors`."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        vectors = values.reshape(table.num_rows, -1).astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring.
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE
        )
        ids = table["vec_id"].to_numpy()
        return cls(ids, vectors, norms, codes, scales, errors.astype(np.float32))


def find_nearest_vectors(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` nearest candidates.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller
    id, and a query never matches its own id. Rows are dropped if the id is null or the vector is
    null, empty, zero or has a null or non-finite component. Only vectors of equal dimension are
    compared. Duplicate rows count separately, and a query without candidates produces no rows.
    """
    spark = queries.sparkSession
    queries = KeyedTable.of(_usable(queries), "vec_id", "embedding").rows.select(
        "key", "row.*"
    )
    candidates = _usable(candidates)
    n_query_blocks = _block_count(queries)
    n_blocks = max(_block_count(candidates), cores(spark))
    if n_query_blocks == 1:
        return _block_join(queries, candidates, n_blocks, k)
    with Workspace(spark) as workspace:
        queries, block_id = workspace.store(queries), _hash_block_id(
            n_query_blocks, "key"
        )
        query_blocks = (queries.filter(block_id == i) for i in range(n_query_blocks))
        return materialize_sequentially(
            spark, (_block_join(df, candidates, n_blocks, k) for df in query_blocks)
        )


def _block_join(
    queries: DataFrame, candidates: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Join one query block against every candidate block and return the top `k` per query."""
    # Salt with the partition id so duplicates from different partitions do not skew one block.
    candidates_df = candidates.withColumn(
        "block", _hash_block_id(n_blocks, "vec_id", spark_partition_id())
    )
    sides = (queries.withColumn("block", _explode_block_ids(n_blocks)), candidates_df)
    join_keys = ["block", "length"]
    n_partitions = choose_partition_count(queries.sparkSession, 2 * n_blocks)
    left, right = (
        side.repartition(n_partitions, *join_keys).groupBy(join_keys) for side in sides
    )
    matches_df = left.cogroup(right).applyInArrow(
        lambda query_table, block: _search(query_table, block, k),
        "key bigint, query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "vec_id"))
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _usable(df: DataFrame) -> DataFrame:
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS length"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _block_count(vectors_df: DataFrame) -> int:
    return math.ceil(
        (vectors_df.select(F.sum("length")).first()[0] or 1) / BLOCK_VALUES
    )


def _hash_block_id(n_blocks: int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search(query_table: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Find each query's top `k` matches in one candidate block, using a min-heap per query."""
    if not (query_table.num_rows and block.num_rows):
        return _RESULT_SCHEMA.empty_table()
    block = _prune_duplicate_vectors(block, k)
    starts = range(0, block.num_rows, TILE_CANDIDATES)
    tiles = [
        _QuantizedBlock.of(block.slice(start, TILE_CANDIDATES)) for start in starts
    ]
    results = []
    for offset in range(0, query_table.num_rows, TILE_QUERIES):
        query_batch = query_table.slice(offset, TILE_QUERIES)
        queries, heaps = _QuantizedBlock.of(query_batch), [
            [] for _ in range(query_batch.num_rows)
        ]
        for tile in tiles:
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else _NO_SCORE for heap in heaps]
            )
            pairs = _filter_candidate_pairs(queries, tile, thresholds, k)
            for query_idx, vec_id, score in _top_k_pairs(queries, tile, *pairs, k):
                push = (
                    heapq.heappush if len(heaps[query_idx]) < k else heapq.heappushpop
                )
                push(heaps[query_idx], (score, -vec_id))
        sizes = list(map(len, heaps))
        columns = [
            np.repeat(query_batch["key"].to_numpy(), sizes),
            np.repeat(queries.ids, sizes),
            [-negated_id for heap in heaps for _, negated_id in heap],
            [score for heap in heaps for score, _ in heap],
        ]
        results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


def _prune_duplicate_vectors(block: pa.Table, k: int) -> pa.Table:
    """Drop duplicate vectors that cannot reach the top `k`; error bounds cannot prune ties.

    Keep each vector's `k + 1` smallest ids (one may be the query's own) and up to `k` rows per id.
    """
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    _, group_ids = np.unique(
        values.view(f"V{values.nbytes // block.num_rows}"), return_inverse=True
    )
    ids = block["vec_id"].to_numpy()
    order = np.lexsort((ids, group_ids))
    bounds = run_bounds(group_ids[order], ids[order])
    n_rows = np.diff(bounds)
    n_ids = np.diff(run_bounds(group_ids[order[bounds[:-1]]]))
    keep_mask = (positions_in_runs(n_ids).repeat(n_rows) <= k) & (
        positions_in_runs(n_rows) < k
    )
    return block.take(np.sort(order[keep_mask]))


def _filter_candidate_pairs(
    queries: _QuantizedBlock, tile: _QuantizedBlock, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of pairs whose upper bound meets the query's threshold.

    Terms that depend only on the query are combined into one cutoff per row of the product matrix.
    """
    # BLAS has no integer matmul, but floats represent these int8 dot products exactly.
    exact_dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 1 << 24
        else np.float64
    )
    products = queries.codes.astype(exact_dtype) @ tile.codes.astype(exact_dtype).T
    products *= tile.scales
    error_bounds = (1 + queries.errors) * (1 + tile.errors.max()) - 1
    if len(tile.ids) >= k and thresholds.min() == _NO_SCORE:
        masked_products = np.where(queries.ids[:, None] == tile.ids, -np.inf, products)
        masked_products.partition(-k, axis=1)
        thresholds = np.maximum(
            thresholds, masked_products[:, -k] * queries.scales - error_bounds
        )
    cutoffs = ((thresholds - error_bounds) / queries.scales).astype(exact_dtype)
    rows, columns = np.divmod(
        np.flatnonzero(products >= cutoffs[:, None]), len(tile.ids)
    )
    ids_differ = queries.ids[rows] != tile.ids[columns]
    return rows[ids_differ], columns[ids_differ]


def _top_k_pairs(
    queries: _QuantizedBlock,
    tile: _QuantizedBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> Iterator[tuple[int, int, float]]:
    """Rescore pairs and return each query's top `k` as (query index, candidate id, exact cosine)."""
    scores = np.empty(len(rows))
    batch_size = math.ceil(RECOMPUTED_VALUES / tile.codes.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            queries.vectors[rows[batch]] * tile.vectors[columns[batch]]
        ).sum(axis=1)
    scores /= queries.norms[rows] * tile.norms[columns]
    ids = tile.ids[columns]
    top_k = np.lexsort((ids, -scores, rows))[
        positions_in_runs(np.diff(run_bounds(rows))) < k
    ]
    return zip(
        rows[top_k].tolist(), ids[top_k].tolist(), scores[top_k].tolist(), strict=True
    )
