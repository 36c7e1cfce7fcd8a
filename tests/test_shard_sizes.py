"""Tests for the number of training rows per nearest-neighbor search task."""

import numpy as np
import pyarrow as pa

from flowlens.operators.neighbors.index import IndexLimits, NeighborIndex
from flowlens.runtime import cores


def build_index(spark, n_rows, shard_rows):
    (a, b), ids = np.random.default_rng(0).random((2, n_rows)), np.arange(n_rows)
    train_df = spark.createDataFrame(
        pa.table({"id": ids, "a": a, "b": b, "y": ids % 2})
    )
    return NeighborIndex(
        train_df, "id", ["a", "b"], "y", limits=IndexLimits(shard_rows=shard_rows)
    )


def test_largest_shard_stays_near_row_limit(spark):
    with build_index(spark, 128_000, 1000) as index:
        sizes = [n for (n,) in index._shards.selectExpr("size(_labels)").collect()]
    assert sum(sizes) == 128_000 and max(sizes) < 1200


def test_full_shards_are_in_separate_partitions(spark):
    with build_index(spark, 300 * cores(spark), 100) as index:
        partition_ids = index._shards.selectExpr("spark_partition_id()").collect()
    assert len(set(partition_ids)) == len(partition_ids) >= 3 * cores(spark)
