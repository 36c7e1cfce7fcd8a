"""Tests for task memory usage when routing rows to their subtrees."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.trees import crown


def test_row_copies_are_freed_with_serialized_batches(monkeypatch):
    monkeypatch.setattr(
        crown.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    x = np.random.default_rng(0).random((8, 50_000))
    features = tuple("abcdefgh")
    batch = pa.record_batch(dict(zip(features, x), _tree=np.zeros(len(x[0]), np.int32)))
    splits = AxisSplits.breadth_first(np.array([0, LEAF, LEAF]), np.array([0.5, 0, 0]))
    tree_ids = pa.array([0], pa.int32())
    depth = np.array([0, 1, 1])
    bucket = np.array([0, 0, 1])
    top_tree = crown.Crown(features, tree_ids, splits, depth, bucket)
    broadcast = SimpleNamespace(value=(top_tree, np.arange(2), np.ones(2, int)))
    baseline_bytes = pa.total_allocated_bytes()
    serialized = crown._serialize_rows(broadcast, iter([batch]))
    assert next(serialized)["task"].to_pylist() == [0, 1]
    assert pa.total_allocated_bytes() - baseline_bytes < x.nbytes / 10


def test_coalesced_batches_are_freed_when_caller_releases_them():
    batches = [pa.record_batch({"a": np.arange(10_000)})] * 8
    baseline_bytes = pa.total_allocated_bytes()
    coalesced = crown._coalesce_batches(batches, 200_000)
    for expected_count in (30_000, 30_000, 20_000):
        actual_count = next(coalesced).num_rows
        assert (
            actual_count == expected_count
            and pa.total_allocated_bytes() - baseline_bytes < 10_000
        )
