"""Impurity-based feature importance for decision trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from flowlens.operators.trees.model import TreeModel
from flowlens.operators.trees.nodes import with_child_stats
from flowlens.runtime import create_local_dataframe


def feature_importances(model: TreeModel) -> DataFrame:
    """Return each feature's split count, minimum split depth and normalized impurity decrease.

    `importance` is 0 for unused features, and for all features if the tree has zero total gain.
    """
    n_left_expr = (
        "aggregate(map_values(counts_L), 0L, (total, n) -> total + n) AS n_left"
    )
    # Use the squared distance between the children's class proportions so zero gain is exactly 0.
    diff_expr = "nvl(l, 0) / n_left - nvl(r, 0) / (n_rows - n_left)"
    class_diffs_expr = (
        f"map_values(map_zip_with(counts_L, counts_R, (label, l, r) -> {diff_expr}))"
    )
    distance_expr = (
        f"aggregate({class_diffs_expr}, 0D, (total, gap) -> total + gap * gap)"
    )
    split_stats_df = (
        with_child_stats(model.nodes, lit(True))
        .selectExpr("*", n_left_expr)
        .groupBy("feature")
        .agg(
            count("*"),
            F.min("depth"),
            expr(f"sum({distance_expr} * n_left * (n_rows - n_left) / n_rows)"),
        )
    )
    feature_stats = dict.fromkeys(
        () if model.is_empty else model.features, (0, None, 0.0)
    )
    feature_stats |= {feature: stats for feature, *stats in split_stats_df.collect()}
    total_gain = sum(gain for _, _, gain in feature_stats.values()) or 1
    return create_local_dataframe(
        model.nodes.sparkSession,
        [
            (name, n, depth, gain / total_gain)
            for name, (n, depth, gain) in feature_stats.items()
        ],
        "feature string, n_splits bigint, min_depth int, importance double",
    )
