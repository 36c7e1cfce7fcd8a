"""Tests for peak task memory when building and searching a shard."""

import numpy as np
import pyarrow as pa

from flowlens.operators.neighbors.boxes import cut_space
from flowlens.operators.neighbors.distances import EUCLIDEAN
from flowlens.operators.neighbors.shard import SearchParams
from flowlens.operators.neighbors.tasks import ShardSearch, prepare
from tests.support import measure_peak_bytes


def make_shard_visit(x, n_queries, k):
    """Return a callable that probes a shard of points `x` with zero-radius, non-matching queries."""
    features = [f"x{n}" for n in range(len(x))]
    params = SearchParams(k, EUCLIDEAN)
    ids = np.arange(len(x[0]))
    points = pa.table(dict(zip(features, x), _id=ids, _label=ids % 2, _shard=0 * ids))
    prepared = prepare(params, features, 4, points)
    zeros = np.zeros(n_queries)
    queries = pa.table(
        dict.fromkeys([*features, "_reach", "_reach_id", "_query"], zeros)
    )
    return lambda: ShardSearch(features, params, None).on_visit(
        ["_query"], queries, prepared
    )


def test_spatial_partitioning_does_not_retain_copies_of_points():
    x = np.random.default_rng(0).random((14, 30_000))
    assert measure_peak_bytes(lambda: cut_space(x, 32, EUCLIDEAN)) < 1.5 * x.nbytes


def test_prepared_shard_is_searched_without_copying():
    x = np.random.default_rng(0).random((14, 30_000))
    assert measure_peak_bytes(make_shard_visit(x, 10, 5)) < x.nbytes / 4


def test_neighbor_buffers_are_allocated_per_query_batch():
    x = np.random.default_rng(0).random((2, 500))
    assert measure_peak_bytes(make_shard_visit(x, 40_000, 51)) < 16 << 20
