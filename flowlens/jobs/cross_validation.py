"""Tune a decision tree on flow CSV files with cross-validation and save the best model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, when

from flowlens.jobs.loading import load_flow_table, write_table
from flowlens.operators.metrics import safe_divide
from flowlens.operators.ordering import with_hash_positions
from flowlens.operators.splits import (
    HOLDOUT_SEED,
    TEST,
    TRAIN,
    holdout_split,
    part,
    shuffle_key,
)
from flowlens.operators.trees.growth import fit_trees
from flowlens.operators.trees.pruning import Alpha, prune
from flowlens.operators.trees.sweeps import cut_at_depth, size_sweep
from flowlens.runtime import (
    checkpoint,
    create_local_dataframe,
    snapshot,
    repartition_if_small,
)
from flowlens.settings import DEPTH_LIMITS, FOLDS, MALWARE_TASK, PRUNING_ALPHAS, Task


def run_cross_validation(
    spark: SparkSession,
    root: str,
    output: str,
    task: Task = MALWARE_TASK,
    depths: Sequence[int | None] = DEPTH_LIMITS,
    alphas: Mapping[int, Alpha] = PRUNING_ALPHAS,
) -> DataFrame:
    """Grid search over depth limits and pruning strengths using the files under `root`.

    Returns the `report` table. The combination with the best cross-validated accuracy is marked
    `chosen` and scored on the test set. Ties are broken by fewer leaves, then stronger pruning,
    then lower `max_depth`. The best tree, fitted on the full training set, is saved to
    `<output>/tree` and its hyperparameters to `<output>/settings`.

    Only one tree per fold and the final tree are fitted; smaller candidates are derived from them.
    """
    flows_df = load_flow_table(spark, root, output, task).table
    df = _with_folds(flows_df.select("row_id", *task.features, task.label))
    train_filters = [col("fold") != fold for fold in range(FOLDS + 1)]
    trees = fit_trees(part(df, TRAIN), task.features, task.label, train_filters)
    scores_df = checkpoint(
        size_sweep(trees, df, task.label, [TRAIN, TEST], depths, alphas, col("fold"))
        .groupBy("max_depth", col("setting").alias("alpha_milli"))
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("n_train", "right_train", "n_test", "right_test")
            ),
            max_by("n_leaves", "tree").alias("n_leaves"),
        )
        .filter(f"n_train >= {FOLDS}")
    )
    ranked_df = scores_df.orderBy(
        desc("right_train"), "n_leaves", desc("alpha_milli"), "max_depth"
    )
    is_chosen = lit(False)
    if best_params := ranked_df.select("max_depth", "alpha_milli").first():
        final_tree = cut_at_depth(trees.tree(FOLDS), [best_params.max_depth])
        prune(final_tree, alphas[best_params.alpha_milli]).save(f"{output}/tree")
        settings_df = create_local_dataframe(
            spark, [best_params], "max_depth int, alpha_milli int"
        )
        settings_df.write.parquet(f"{output}/settings")
        is_chosen = expr(
            f"max_depth = {best_params.max_depth} AND alpha_milli = {best_params.alpha_milli}"
        )
    report_df = scores_df.select(
        "max_depth",
        "alpha_milli",
        col("right_train").alias("n_correct"),
        safe_divide("right_train", "n_train").alias("cv_accuracy"),
        "n_leaves",
        is_chosen.alias("chosen"),
        when(is_chosen, safe_divide("right_test", "n_test")).alias("test_accuracy"),
    )
    return write_table(report_df, f"{output}/report")


def _with_folds(df: DataFrame) -> DataFrame:
    """Assign shuffled training rows to folds round-robin, and test rows to one extra fold."""
    split_df = holdout_split(df, "row_id")
    train_df = part(split_df, TRAIN).withColumn(
        "_key", shuffle_key("row_id", HOLDOUT_SEED)
    )
    indexed_df = with_hash_positions(train_df, "_key", "_place")
    folds_df = indexed_df.selectExpr(
        *split_df.columns, f"int(_place % {FOLDS}) AS fold"
    )
    return snapshot(
        repartition_if_small(
            folds_df.union(part(split_df, TEST).select("*", lit(FOLDS))), "row_id"
        )
    )
