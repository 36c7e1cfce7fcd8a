"""Tests for the number of rows per subtree training task."""

from pyspark.sql.functions import lit

from flowlens.operators.trees import waves
from flowlens.operators.trees.growth import GrowthLimits, fit_trees
from tests.test_trees import FEATURES, make_df


def test_nodes_near_row_limit_are_assigned_to_separate_tasks(spark, monkeypatch):
    def checked_grow_subtrees(chunk, *args, grow_subtrees=waves.grow_subtrees):
        if len(chunk.y) > 50:
            raise MemoryError(f"a task got {len(chunk.y)} rows")
        return grow_subtrees(chunk, *args)

    monkeypatch.setattr(waves, "grow_subtrees", checked_grow_subtrees)
    monkeypatch.setattr(waves, "cores", lambda _: 1)
    df = make_df(
        spark, [{"a": i, "y": int(i >= 45) ^ (i % 45 == 20)} for i in range(90)]
    )
    model = fit_trees(
        df, FEATURES, "y", [lit(True)] * 3, limits=GrowthLimits(task_rows=50)
    )
    assert model.nodes.count() == 3 * 11
