"""Tests that passes over shared training data skip rows that no tree still needs."""

from pyspark.sql.functions import col

from flowlens.operators.trees import search
from flowlens.operators.trees.growth import GrowthLimits, fit_trees
from tests import brute_force as slow
from tests.test_trees import FEATURES, assert_tree_matches, make_df, make_noisy_rows


def test_later_passes_over_shared_training_data_scan_fewer_rows(spark, monkeypatch):
    scanned_dfs = []
    original_look_into = search.SplitSearch.look_into

    def record_scan(self, blocks, upper, spans):
        scanned_dfs.append(blocks)
        return original_look_into(self, blocks, upper, spans)

    monkeypatch.setattr(search.SplitSearch, "look_into", record_scan)
    rows = [
        row for row in make_noisy_rows(300, [0, 1, 2]) for _ in range(1 + row["id"] % 2)
    ]
    rows += [{"id": i, "a": i, "b": 0, "c": 0, "y": 3} for i in range(300, 600)]
    train_conditions = [col("id") % 5 != i for i in range(3)]
    limits = GrowthLimits(task_rows=90)
    model = fit_trees(
        make_df(spark, rows).coalesce(2), FEATURES, "y", train_conditions, limits=limits
    )
    for i in range(3):
        train_rows = [row for row in rows if row["id"] % 5 != i]
        assert_tree_matches(model.tree(i), slow.grow(train_rows, FEATURES, "y"))
    first_pass_bytes, last_pass_bytes = (
        scanned_dfs[i].selectExpr("sum(length(x))").first()[0] for i in (0, -1)
    )
    assert last_pass_bytes < 0.8 * first_pass_bytes
