"""Tests for memory copies made while a task prepares a shard."""

import numpy as np
import pyarrow as pa

from flowlens.operators.neighbors.distances import EUCLIDEAN
from flowlens.operators.neighbors.shard import SearchParams
from flowlens.operators.neighbors.tasks import prepare

AXES = [f"x{i}" for i in range(14)]
SEARCH = SearchParams(5, EUCLIDEAN)


def make_points(n_rows):
    rng = np.random.default_rng(0)
    x = rng.random((len(AXES), n_rows))
    ids = rng.permutation(n_rows)
    return pa.table(dict(zip(AXES, x), _id=ids, _label=ids % 2, _shard=0 * ids))


def test_shard_buffers_are_not_copied_into_output_row():
    table = make_points(30_000)
    bytes_before = pa.total_allocated_bytes()
    prepared = prepare(SEARCH, AXES, 4, table)
    assert pa.total_allocated_bytes() - bytes_before < prepared.nbytes / 4


def test_batch_iterator_and_table_produce_same_shard():
    table = make_points(3000)
    assert prepare(SEARCH, AXES, 4, iter(table.to_batches(700))) == prepare(
        SEARCH, AXES, 4, table
    )
