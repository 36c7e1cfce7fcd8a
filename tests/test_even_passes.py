"""Tests that passes over shared training rows use all cores, regardless of input partitioning."""

from pyspark.sql.functions import col, spark_partition_id

from flowlens.operators.trees import blocks, search, waves
from flowlens.operators.trees.growth import GrowthLimits, fit_trees
from tests import brute_force as slow
from tests.test_trees import FEATURES, assert_tree_matches, make_df, make_noisy_rows


def test_single_partition_input_is_rebalanced_across_cores(spark, monkeypatch):
    scanned_dfs = []
    look_into = search.SplitSearch.look_into

    def spy_look_into(self, packed, upper, spans):
        scanned_dfs.append(packed)
        return look_into(self, packed, upper, spans)

    monkeypatch.setattr(search.SplitSearch, "look_into", spy_look_into)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 10)
    monkeypatch.setattr(waves, "cores", lambda _: 3)
    rows = make_noisy_rows(400, [0, 1, 2])
    train_filters = [col("id") % 5 != n for n in range(2)]
    df = make_df(spark, rows).coalesce(1)
    limits = GrowthLimits(task_rows=2)
    model = fit_trees(df, FEATURES, "y", train_filters, max_depth=4, limits=limits)
    for n in range(2):
        train_rows = [row for row in rows if row["id"] % 5 != n]
        assert_tree_matches(
            model.tree(n), slow.grow(train_rows, FEATURES, "y", max_depth=4)
        )
    partition_sizes = [
        n for _, n in scanned_dfs[-1].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 3 and max(partition_sizes) - min(partition_sizes) <= 2
    )
