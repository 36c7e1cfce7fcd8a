"""Tests for column pruning when routing rows to the subtrees of a large tree."""

from pyspark.sql.functions import raise_error

from flowlens.operators.trees.growth import fit_tree
from tests import brute_force as slow
from tests.support import assert_rows_equal
from tests.test_crown import LIMITS
from tests.test_trees import FEATURES, make_df, make_noisy_rows


def test_unselected_column_is_not_shuffled(spark):
    rows = make_noisy_rows(400, [0, 1, 2])
    model = fit_tree(make_df(spark, rows), FEATURES, "y")
    reference_tree = slow.grow(rows, FEATURES, "y")
    wide_df = (
        make_df(spark, rows)
        .repartition(2)
        .withColumn("unread", raise_error("read").cast("int"))
    )
    predictions = model.predict(wide_df, limits=LIMITS, columns=["id", "prediction"])
    assert_rows_equal(
        predictions, [(row["id"], slow.predict(reference_tree, row)) for row in rows]
    )
