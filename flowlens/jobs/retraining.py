"""Evaluate whether retraining with analyst-labelled traffic improves the malware tree."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from flowlens.operators.columns import union_tagged
from flowlens.operators.metrics import accuracy
from flowlens.operators.splits import TEST, TRAIN, part
from flowlens.operators.trees.growth import fit_trees
from flowlens.schema import MEASURE_COLUMNS


def compare_retrained(archive_df: DataFrame, reviewed_df: DataFrame) -> DataFrame:
    """Score the tree on both test sets, 'before' and 'after' adding the reviewed training rows.

    Both inputs need the measure columns, `malware` and `split`. The two trees share training scans.
    """
    sources = {"archive": archive_df, "reviewed": reviewed_df}
    combined_df = union_tagged(sources, "test_set").select(
        "test_set", "split", "malware", *MEASURE_COLUMNS
    )
    is_train = col("split") == TRAIN
    train_filters = {
        "before": is_train & (col("test_set") == "archive"),
        "after": is_train,
    }
    trees = fit_trees(
        combined_df, MEASURE_COLUMNS, "malware", list(train_filters.values())
    )

    test_df = part(combined_df, TEST).withColumn(
        "tree", explode(lit(list(range(len(train_filters)))))
    )
    group_keys = ["tree", "test_set"]
    predictions_df = trees.predict(
        test_df, col("tree"), columns=[*group_keys, "malware", "prediction"]
    )
    scores_df = accuracy(predictions_df, "malware", group_keys)
    combinations_df = trees.nodes.filter("depth = 0").select(
        "tree",
        lit(list(train_filters))[col("tree")].alias("model"),
        explode(lit(list(sources))).alias("test_set"),
        col("n_rows").alias("n_train"),
    )
    return (
        combinations_df.join(scores_df, group_keys, "left")
        .fillna(0)
        .select("model", "test_set", "n_train", "n_test", "n_correct", "accuracy")
    )
