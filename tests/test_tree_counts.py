"""Tests for the class counts a task emits in one pass of the split search."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from flowlens.operators.trees import cells
from flowlens.operators.trees.growth import fit_tree, find_root_splits
from flowlens.runtime import checkpoint, configured
from tests import brute_force as slow
from tests.support import count_shuffle_records
from tests.test_trees import (
    FEATURES,
    SMALL_LIMITS,
    assert_tree_matches,
    make_df,
    make_noisy_rows,
)


def test_counts_are_aggregated_across_batches_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cells, "unpack", partial(cells.unpack, limit=10))
    df = checkpoint(make_df(spark, make_noisy_rows(1000, [0, 1])).coalesce(1))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert (
            count_shuffle_records(
                spark, lambda: find_root_splits(df, FEATURES, "y", [lit(True)])
            )
            < 50
        )


@pytest.mark.parametrize("held_bytes", [0, 1 << 20])
def test_duplicates_of_each_class_are_counted_regardless_of_flush_threshold(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr(cells, "_HELD_BYTES", held_bytes)
    rows = [
        row for row in make_noisy_rows(150, [0, 1, 2]) for _ in range(1 + 3 * row["y"])
    ]
    model = fit_tree(
        make_df(spark, rows).coalesce(2),
        FEATURES,
        "y",
        max_depth=2,
        limits=SMALL_LIMITS,
    )
    assert_tree_matches(model, slow.grow(rows, FEATURES, "y", max_depth=2))
