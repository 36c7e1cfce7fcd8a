"""Tests for shuffle volume and data copying in passes over large nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from flowlens.operators.axis_splits import LEAF, AxisSplits
from flowlens.operators.trees import cells, waves
from flowlens.operators.trees.growth import GrowthLimits, fit_tree, find_root_splits
from flowlens.runtime import checkpoint
from tests import brute_force as slow
from tests.support import count_shuffle_records
from tests.test_trees import (
    FEATURES,
    SMALL_LIMITS,
    assert_tree_matches,
    make_df,
    make_noisy_rows,
)


def test_noisy_node_does_not_shuffle_counts_per_distinct_value(spark):
    rng, n_rows = np.random.default_rng(0), 40_000
    columns = {name: rng.random(n_rows) for name in FEATURES}
    noisy_table = pa.table(
        columns | {"y": (rng.random(n_rows) < 0.05).astype(np.int32)}
    )
    df = checkpoint(spark.createDataFrame(noisy_table).coalesce(2))
    assert (
        count_shuffle_records(
            spark, lambda: find_root_splits(df, FEATURES, "y", [lit(True)])
        )
        < 1000
    )


def test_incremental_count_aggregation_produces_same_tree(spark, monkeypatch):
    monkeypatch.setattr(cells, "_WAITING_COUNTS", 3)
    rows = make_noisy_rows(300, [0, 1, 2])
    model = fit_tree(
        make_df(spark, rows).repartition(4),
        FEATURES,
        "y",
        max_depth=2,
        limits=SMALL_LIMITS,
    )
    assert_tree_matches(model, slow.grow(rows, FEATURES, "y", max_depth=2))


def test_unbalanced_splits_do_not_rewrite_rows_to_scratch_table(spark, monkeypatch):
    monkeypatch.delattr(waves, "scratch_table")
    rows = [{"a": i, "b": 0, "c": 0, "y": i % 2} for i in range(40)]
    limits = GrowthLimits(task_rows=36, wave_levels=1)
    model = fit_tree(make_df(spark, rows), FEATURES, "y", limits=limits)
    assert_tree_matches(model, slow.grow(rows, FEATURES, "y"))


def test_members_of_selected_leaves_match_tree_traversal():
    axis = np.array([0, 1, 0, LEAF, 0, LEAF, LEAF, LEAF, LEAF])
    splits = AxisSplits.breadth_first(axis, np.array([5.0, 3, 7, 0, 2, 0, 0, 0, 0]))
    x = np.random.default_rng(0).integers(0, 10, (2, 500)).astype(float)
    leaf_ids = splits.descend(x, np.zeros(500))
    for leaves in ([8], [3, 6], [3, 5, 6, 7, 8]):
        actual = splits.members(
            x, 0, np.arange(500), splits.leading_to(np.array(leaves))
        )
        expected = {leaf: np.flatnonzero(leaf_ids == leaf).tolist() for leaf in leaves}
        assert {leaf: row_indices.tolist() for leaf, row_indices in actual} == expected
