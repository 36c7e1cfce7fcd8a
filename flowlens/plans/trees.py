"""Decision trees for malware detection and application classification on archived flows."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from flowlens.operators.columns import union_tagged
from flowlens.operators.features import FILE_ORDER
from flowlens.operators.metrics import (
    accuracy,
    binary_scores,
    class_scores,
    confusion_matrix,
)
from flowlens.operators.ordering import rows_at
from flowlens.operators.splits import TEST, TRAIN, VALID, part
from flowlens.operators.trees import holdouts, sweeps
from flowlens.operators.trees.binning import compute_bin_edges
from flowlens.operators.trees.growth import fit_tree, find_root_splits
from flowlens.operators.trees.importance import feature_importances
from flowlens.operators.trees.model import TreeModel
from flowlens.operators.trees.pruning import prune
from flowlens.operators.trees.unseen import leave_one_family_out_recall
from flowlens.plans.datasets import holdout_rows, task_rows, load_three_way_split
from flowlens.runtime import run_concurrently, new_scratch_path
from flowlens.schema import FLOW_COLUMNS, MALWARE
from flowlens.settings import (
    APP_TASK,
    BINNED_ERROR_FRACTION,
    DEPTH_LIMITS,
    EXPLANATORY_TREE_DEPTH,
    HOLDOUT_SEEDS,
    LIVE_ALPHA,
    MALWARE_TASK,
    PRUNING_ALPHAS,
    SPOT_CHECK_POSITIONS,
    TREE_BINS,
    Task,
)

_RULE_COLUMNS = ("node", "depth", "feature", "threshold", "n_rows")


def fit_holdout_tree(
    spark: SparkSession, data_dir: str, task: Task, *extra: str
) -> tuple[TreeModel, DataFrame]:
    """Fit an unpruned tree on the training split; return it with the train and test rows."""
    holdout_df = holdout_rows(spark, data_dir, task, *extra)
    return fit_tree(part(holdout_df, TRAIN), task.features, task.label), holdout_df


def fit_live_tree(
    spark: SparkSession, data_dir: str, task: Task = MALWARE_TASK
) -> TreeModel:
    """Fit the holdout tree and prune it with the alpha used for scoring live traffic."""
    model, _ = fit_holdout_tree(spark, data_dir, task)
    return prune(model, LIVE_ALPHA)


def malware_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the unpruned malware tree."""
    model, _ = fit_holdout_tree(spark, data_dir, MALWARE_TASK)
    return _select_malware_nodes(model)


def app_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the unpruned application tree."""
    model, _ = fit_holdout_tree(spark, data_dir, APP_TASK)
    return _select_app_nodes(model)


def tree_fit_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the malware tree after cost-complexity pruning."""
    return _select_malware_nodes(fit_live_tree(spark, data_dir))


def app_tree_fit_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the application tree after cost-complexity pruning."""
    return _select_app_nodes(fit_live_tree(spark, data_dir, APP_TASK))


def malware_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of an interpretable depth-2 malware tree fitted on all flows."""
    return _select_malware_nodes(_fit_explanatory_tree(spark, data_dir, MALWARE_TASK))


def app_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 tree on all TCP flows and return its nodes with per-application counts."""
    nodes_df = _fit_explanatory_tree(spark, data_dir, APP_TASK).nodes
    return nodes_df.selectExpr(
        *_RULE_COLUMNS, "gini", "prediction", "explode(class_counts) AS (app, n_app)"
    )


def malware_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malware tree's leaf and prediction for every archived flow."""
    return _predict_holdout(spark, data_dir, MALWARE_TASK)


def app_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application tree's leaf and prediction for every archived TCP flow."""
    return _predict_holdout(spark, data_dir, APP_TASK)


def malware_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malware tree's confusion counts, accuracy, recall and precision per split."""
    return binary_scores(
        _predict_holdout(spark, data_dir, MALWARE_TASK), "malware", ["split"]
    )


def app_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application tree's train and test accuracy."""
    scores_df = accuracy(_predict_holdout(spark, data_dir, APP_TASK), "app", ["split"])
    return scores_df.withColumnRenamed("n_test", "n_rows")


def app_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application tree's confusion matrix on the test split."""
    model, holdout_df = fit_holdout_tree(spark, data_dir, APP_TASK)
    return confusion_matrix(model.predict(part(holdout_df, TEST)), "app", model.classes)


def app_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-application recall and precision; overall accuracy hides rare-class errors."""
    model, holdout_df = fit_holdout_tree(spark, data_dir, APP_TASK)
    return class_scores(
        model.predict(part(holdout_df, TEST)), part(holdout_df, TRAIN), "app"
    )


def root_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by how well their best root split separates malware."""
    return _rank_features(spark, data_dir, MALWARE_TASK)


def app_root_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the TCP features by how well their best root split separates applications."""
    return _rank_features(spark, data_dir, APP_TASK)


def malware_root_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malware tree's root split for each of 20 holdouts."""
    return _root_stability(spark, data_dir, MALWARE_TASK)


def app_root_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application tree's root split for each of 20 holdouts."""
    return _root_stability(spark, data_dir, APP_TASK)


def malware_repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malware tree's test accuracy on 20 holdouts, with summary statistics."""
    return _repeated_holdout(spark, data_dir, MALWARE_TASK)


def app_repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application tree's test accuracy on 20 holdouts, with summary statistics."""
    return _repeated_holdout(spark, data_dir, APP_TASK)


def malware_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malware tree's test accuracy at max depths 1 to 12 and 0 (unlimited)."""
    return sweeps.depth_sweep(
        *fit_holdout_tree(spark, data_dir, MALWARE_TASK), "malware", DEPTH_LIMITS
    )


def app_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application tree's test accuracy at max depths 1 to 12 and 0 (unlimited)."""
    return sweeps.depth_sweep(
        *fit_holdout_tree(spark, data_dir, APP_TASK), "app", DEPTH_LIMITS
    )


def malware_pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malware tree's train and test accuracy for 100 pruning alphas."""
    return _pruning_sweep(spark, data_dir, MALWARE_TASK)


def app_pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application tree's train and test accuracy for 100 pruning alphas."""
    return _pruning_sweep(spark, data_dir, APP_TASK)


def pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malware tree's size and accuracy at each pruning step, from full tree to root."""
    return sweeps.pruning_path(
        *fit_holdout_tree(spark, data_dir, MALWARE_TASK), "malware"
    )


def malware_tree_binned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a quantile-binned malware tree, save it as `tree` and return test predictions."""
    return _binned_predictions(spark, data_dir, MALWARE_TASK, output)


def app_tree_binned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a quantile-binned application tree, save it as `tree` and return test predictions."""
    return _binned_predictions(spark, data_dir, APP_TASK, output)


def tree_tuned_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best pruning alpha and its scores for both labels.

    Alpha is selected by validation accuracy, with ties broken by the largest alpha.
    """
    split_df = load_three_way_split(spark, data_dir, *FLOW_COLUMNS, "app")

    def tune_alpha(label: str) -> tuple[str, DataFrame]:
        model = fit_tree(part(split_df, TRAIN), FLOW_COLUMNS, label)
        sweep_df = sweeps.pruning_sweep(
            model, split_df, label, PRUNING_ALPHAS, [VALID, TEST]
        )
        return label, sweep_df.orderBy(desc("valid_accuracy"), desc("setting")).limit(1)

    results = run_concurrently(
        spark, partial(tune_alpha, "malware"), partial(tune_alpha, "app")
    )
    return union_tagged(dict(results), "target").withColumnRenamed(
        "setting", "alpha_milli"
    )


def spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both trees' predictions for five hand-picked rows, with each row's split."""

    def run_spot_check(task: Task) -> tuple[str, DataFrame]:
        model, holdout_df = fit_holdout_tree(
            spark, data_dir, task, "source_file", "row_no"
        )
        selected_df = rows_at(holdout_df, FILE_ORDER, SPOT_CHECK_POSITIONS)
        return task.name, holdouts.spot_check(
            model, selected_df, task.label
        ).selectExpr(
            "ordinal",
            "row_id",
            "flow_id",
            "split",
            f"string({task.label}) AS label",
            "string(prediction) AS prediction",
            "accuracy",
        )

    results = run_concurrently(
        spark, partial(run_spot_check, MALWARE_TASK), partial(run_spot_check, APP_TASK)
    )
    return union_tagged(dict(results), "target")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized impurity-based feature importances for both unpruned trees."""

    def compute_importances(task: Task) -> tuple[str, DataFrame]:
        model, _ = fit_holdout_tree(spark, data_dir, task)
        return task.name, feature_importances(model)

    results = run_concurrently(
        spark,
        partial(compute_importances, MALWARE_TASK),
        partial(compute_importances, APP_TASK),
    )
    return union_tagged(dict(results), "target")


def prediction_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flow's malware votes and test misclassifications across 20 holdout trees."""
    task_df = task_rows(spark, data_dir, MALWARE_TASK)
    features = MALWARE_TASK.features
    trees = holdouts.HoldoutTrees.fit(
        task_df, "flow_id", features, "malware", HOLDOUT_SEEDS
    )
    return trees.stability("flow_id", MALWARE).withColumnRenamed(
        "votes", "malware_votes"
    )


def unseen_malware_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recall per malware family with and without that family in the training data."""
    holdout_df = holdout_rows(spark, data_dir, MALWARE_TASK, "app")
    return leave_one_family_out_recall(
        holdout_df, MALWARE_TASK.features, "malware", MALWARE, "app"
    )


def _select_malware_nodes(model: TreeModel) -> DataFrame:
    n_malware_expr = f"coalesce(class_counts[{MALWARE}], 0) AS n_malware"
    return model.nodes.selectExpr(*_RULE_COLUMNS, n_malware_expr, "gini", "prediction")


def _select_app_nodes(model: TreeModel) -> DataFrame:
    n_majority_expr = "class_counts[prediction] AS n_majority"
    return model.nodes.selectExpr(*_RULE_COLUMNS, n_majority_expr, "gini", "prediction")


def _fit_explanatory_tree(spark: SparkSession, data_dir: str, task: Task) -> TreeModel:
    task_df = task_rows(spark, data_dir, task)
    return fit_tree(
        task_df, task.features, task.label, EXPLANATORY_TREE_DEPTH[task.label]
    )


def _predict_holdout(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    model, holdout_df = fit_holdout_tree(spark, data_dir, task)
    return model.predict(
        holdout_df, columns=["flow_id", "split", task.label, "leaf", "prediction"]
    )


def _rank_features(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    holdout_df = holdout_rows(spark, data_dir, task)
    is_train = col("split") == TRAIN
    return find_root_splits(
        holdout_df, task.features, task.label, [is_train], per_feature=True
    ).drop("tree")


def _root_stability(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    task_df = task_rows(spark, data_dir, task)
    return holdouts.root_stability(
        task_df, "flow_id", task.features, task.label, HOLDOUT_SEEDS
    )


def _repeated_holdout(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    task_df = task_rows(spark, data_dir, task)
    trees = holdouts.HoldoutTrees.fit(
        task_df, "flow_id", task.features, task.label, HOLDOUT_SEEDS
    )
    return trees.scores()


def _pruning_sweep(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    sweep_df = sweeps.pruning_sweep(
        *fit_holdout_tree(spark, data_dir, task), task.label, PRUNING_ALPHAS
    )
    return sweep_df.withColumnRenamed("setting", "alpha_milli")


def _binned_predictions(
    spark: SparkSession, data_dir: str, task: Task, output: str | None
) -> DataFrame:
    holdout_df = holdout_rows(spark, data_dir, task)
    train_df = part(holdout_df, TRAIN)
    output = output or new_scratch_path(spark, f"{task.name}-binned")
    bin_edges = compute_bin_edges(train_df, "flow_id", task.features, TREE_BINS)
    min_errors = math.ceil(BINNED_ERROR_FRACTION * train_df.count())
    model = fit_tree(
        train_df, task.features, task.label, edges=bin_edges, min_errors=min_errors
    )
    model.save(f"{output}/tree")
    return model.predict(part(holdout_df, TEST)).select(
        "flow_id", task.label, "prediction"
    )
