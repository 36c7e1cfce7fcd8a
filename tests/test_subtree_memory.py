"""Tests for the memory a task retains while growing subtrees."""

from flowlens.operators.trees import waves
from flowlens.operators.trees.growth import fit_tree


def test_input_blocks_are_freed_before_growing_subtrees(spark, monkeypatch):
    def checked_unpack(batches, unpack=waves.unpack, **kwargs):
        if isinstance(batches, list):
            raise MemoryError("all blocks stay alive beside their joined copy")
        return unpack(batches, **kwargs)

    monkeypatch.setattr(waves, "unpack", checked_unpack)
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id AS a", "int(id BETWEEN 300 AND 500) AS y"
    )
    assert fit_tree(df, ["a"], "y").nodes.count() == 5
