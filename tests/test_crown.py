"""Tests for prediction with trees that are too large to broadcast."""

import math

import pytest
from pyspark.sql.functions import col, explode, lit

from flowlens.operators.trees import routing
from flowlens.operators.trees.growth import fit_trees
from flowlens.operators.trees.model import RoutingLimits
from tests import brute_force as slow
from tests.support import assert_rows_equal
from tests.test_trees import FEATURES, make_df, make_noisy_rows

LIMITS = RoutingLimits(broadcast_nodes=60, band_levels=2, slice_rows=40)


@pytest.fixture(scope="module")
def forest(spark):
    """Fit a large tree, an empty tree, and one entirely outside the broadcast top nodes."""
    rows = make_noisy_rows(400, ["é", "Z", "a'b"])
    train_sizes = (400, 0, 30)
    model = fit_trees(
        make_df(spark, rows), FEATURES, "y", [col("id") < n for n in train_sizes]
    )
    return model, [slow.grow(rows[:n], FEATURES, "y") for n in train_sizes]


def test_routes_rows_to_leaves_without_per_band_shuffle(spark, forest, monkeypatch):
    monkeypatch.delattr(routing, "by_bands")
    model, trees = forest
    rows = make_noisy_rows(200, ["Z"], seed=1) + make_noisy_rows(1, ["Z"], seed=2) * 150
    invalid_rows = [
        {"id": -1, "c": value, "y": "Z"} for value in (None, math.nan, math.inf)
    ]
    input_df = make_df(spark, rows + invalid_rows).withColumn(
        "tree", explode(lit([0, 1, 2]))
    )
    expected = [
        (
            (row["id"], tree_id, slow.find_leaf(tree, row), slow.predict(tree, row))
            if tree and row["id"] >= 0
            else (row["id"], tree_id, None, None)
        )
        for row in rows + invalid_rows
        for tree_id, tree in enumerate(trees)
    ]
    actual_df = model.predict(input_df, col("tree"), LIMITS)
    assert actual_df.columns == [*input_df.columns, "leaf", "prediction"]
    assert_rows_equal(actual_df.select("id", "tree", "leaf", "prediction"), expected)


@pytest.mark.parametrize("limits", [LIMITS, RoutingLimits()])
def test_predict_returns_requested_columns(spark, forest, limits):
    (model, trees), rows = forest, make_noisy_rows(50, ["Z"], seed=3)
    actual_df = model.tree(0).predict(
        make_df(spark, rows), limits=limits, columns=["prediction", "id"]
    )
    assert_rows_equal(
        actual_df, [(slow.predict(trees[0], row), row["id"]) for row in rows]
    )
