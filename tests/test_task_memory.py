"""Tests for peak task memory when training and applying large trees."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.trees import blocks, crown
from flowlens.operators.trees.growth import GrowthLimits, fit_tree
from tests import brute_force as slow
from tests.test_narrow_blocks import pack_blocks
from tests.test_trees import assert_tree_matches


def test_small_integers_are_downcast_from_double():
    x = np.random.default_rng(0).integers(0, 60_000, (14, 30_000)).astype(float)
    (unpacked,) = blocks.unpack([pa.RecordBatch.from_pylist(pack_blocks(x))])
    assert sum(values.nbytes for values in unpacked.chunk().x) == x.nbytes / 4


def test_thresholds_are_not_rounded_to_feature_dtype(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(0, 12, (3, 200))
    columns = {"a": 2.0**24 - a, "b": 65_535.0 - b, "c": 1 + c * 2.0**-23}
    table = pa.table(columns | {"y": rng.integers(0, 3, 200)})
    df = spark.createDataFrame(table).coalesce(2)
    limits = GrowthLimits(120, first_cells=2)
    model = fit_tree(df, list(columns), "y", limits=limits)
    assert_tree_matches(model, slow.grow(table.to_pylist(), list(columns), "y"))


def test_serialized_rows_are_emitted_incrementally(monkeypatch):
    monkeypatch.setattr(
        crown.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    x = np.random.default_rng(0).random((8, 200_000))
    tree_ids = np.arange(50, dtype=np.int32)
    input_batch = pa.record_batch(
        dict(zip("abcdefgh", x), _tree=np.resize(tree_ids, len(x[0])))
    )
    splits = AxisSplits.breadth_first(np.full(50, LEAF), np.zeros(50))
    top_levels = crown.Crown(
        tuple("abcdefgh"), pa.array(tree_ids), splits, 0 * tree_ids, tree_ids
    )
    output_batches = list(
        crown._serialize_rows(
            SimpleNamespace(value=(top_levels, tree_ids, 0 * tree_ids + 1)),
            iter([input_batch]),
        )
    )
    assert (
        pa.Table.from_batches(output_batches)["task"].to_pylist() == tree_ids.tolist()
    )
    assert max(batch.nbytes for batch in output_batches) < x.nbytes / 4
