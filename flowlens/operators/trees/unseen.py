"""Evaluate a tree's recall on families of the positive class that are held out from training."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from flowlens.operators.classes import class_labels
from flowlens.operators.columns import union_all
from flowlens.operators.splits import TEST, TRAIN, part
from flowlens.operators.trees.growth import fit_trees
from flowlens.runtime import checkpoint

# Number of trees trained together so that they share scans of the data.
TREES_PER_BATCH = 32


def leave_one_family_out_recall(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    pos_label: object,
    family_col: str,
) -> DataFrame:
    """Hold out each family's positive training rows in turn and measure recall on its test rows.

    Returns one row per family with the `n_train` of its tree, its `n_test`, and `n_found_*` (true
    positives) and `recall_*` for both that tree (`unseen`) and a baseline tree fitted on all
    training rows (`seen`).
    """
    train_df = part(df, TRAIN)
    is_positive = col(label_col) == pos_label
    positive_test_df = part(df, TEST).filter(is_positive)
    held_out_families = [None, *class_labels(positive_test_df, family_col)]
    result_dfs = []
    for batch in batched(held_out_families, TREES_PER_BATCH):
        train_filters = [
            ~(is_positive & col(family_col).eqNullSafe(family)) for family in batch
        ]
        model = fit_trees(train_df, features, label_col, train_filters)
        family_array = lit(list(batch)).cast(f"array<{dict(df.dtypes)[family_col]}>")
        holdout_tree = array_position(family_array, col(family_col)) - 1
        has_baseline = batch[0] is None
        tree = explode(
            array(holdout_tree, lit(0 if has_baseline else -1)).cast("array<int>")
        )
        exploded_df = positive_test_df.withColumn("tree", tree).filter("tree >= 0")
        predictions_df = model.predict(
            exploded_df, col("tree"), columns=[family_col, "tree", "prediction"]
        )
        counts_df = predictions_df.groupBy(
            family_col, "tree", (col("tree") == holdout_tree).alias("unseen")
        ).agg(
            count("*").alias("n_test"),
            count_if(col("prediction") == pos_label).alias("found"),
        )
        roots_df = model.nodes.filter("depth = 0").select("tree", "n_rows")
        result_dfs.append(checkpoint(counts_df.join(roots_df, "tree")))
    agg_exprs = (
        "max(n_rows) FILTER (WHERE unseen) AS n_train",
        "max(n_test) AS n_test",
        "max(found) FILTER (WHERE unseen) AS n_found_unseen",
        "max(found) FILTER (WHERE NOT unseen) AS n_found_seen",
    )
    recall_exprs = (
        f"n_found_{suffix} / n_test AS recall_{suffix}" for suffix in ("unseen", "seen")
    )
    family_stats_df = (
        union_all(result_dfs).groupBy(family_col).agg(*map(expr, agg_exprs))
    )
    return family_stats_df.filter("n_train > 0").selectExpr("*", *recall_exprs)
