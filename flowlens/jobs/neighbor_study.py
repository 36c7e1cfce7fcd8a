"""Profile TCP flow CSV files, evaluate a k-NN malware classifier and tune k."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flowlens.jobs.loading import load_flow_table, write_table, write_tables
from flowlens.operators.classes import class_counts, class_labels
from flowlens.operators.columns import select_features, union_all, union_tagged
from flowlens.operators.correlation import correlation_matrix
from flowlens.operators.decision_grid import (
    boundary_lengths,
    decision_grid,
    build_mesh_grid,
    neighbor_classifier,
)
from flowlens.operators.metrics import binary_scores
from flowlens.operators.neighbors.comparison import scaling_effect
from flowlens.operators.neighbors.index import with_neighbors
from flowlens.operators.neighbors.votes import (
    best_k,
    class_probabilities,
    k_sweep,
    predictions_by_k,
    with_prediction,
)
from flowlens.operators.profile import describe, compute_histograms
from flowlens.operators.scaling import MinMax
from flowlens.operators.shapes import table_shapes
from flowlens.operators.splits import (
    TEST,
    TRAIN,
    VALID,
    part,
    stratified_split,
    three_way_split,
)
from flowlens.runtime import run_concurrently, repartition_if_small
from flowlens.schema import ADDRESS_COLUMNS, MALWARE
from flowlens.settings import (
    BOUNDARY_COUNTS,
    BOUNDARY_FEATURES,
    NEIGHBOR_COUNTS,
    NEIGHBORS,
    TCP_MALWARE_TASK,
)

_FEATURES = TCP_MALWARE_TASK.features
_LABEL = TCP_MALWARE_TASK.label


def run_neighbor_study(
    spark: SparkSession,
    root: str,
    output: str,
    compared: Sequence[str] = ADDRESS_COLUMNS,
    boundary_k: int = 1,
) -> DataFrame:
    """Evaluate a k-NN classifier on the files under `root` and write all tables to `output`.

    Returns the `report` table, with one `figure` per `section`, `k` and `metric`: 'test' scores
    for k=5 and 'valid' scores for every candidate k. The effect of scaling is measured on the
    `compared` features, and the decision boundary is computed for `boundary_k`.
    """
    flows_df, holdout_df, three_way_df, overview = _load_and_split(spark, root, output)
    test_scores_df, sweep_df, _ = run_concurrently(
        spark,
        partial(_evaluate_on_test_set, holdout_df, output, compared, boundary_k),
        partial(_tune_k, three_way_df, output),
        partial(_write_profile_tables, flows_df, overview, output),
    )
    sections = {
        TEST: test_scores_df.withColumn("k", lit(NEIGHBORS)).unpivot(
            "k", None, "metric", "figure"
        ),
        VALID: sweep_df.unpivot(
            "k", ["accuracy", "recall", "precision"], "metric", "figure"
        ),
    }
    return write_table(union_tagged(sections, "section"), f"{output}/report")


def run_boundary_study(
    spark: SparkSession,
    root: str,
    output: str,
    features: Sequence[str] = BOUNDARY_FEATURES,
    k_values: Sequence[int] = BOUNDARY_COUNTS,
) -> DataFrame:
    """Measure how k smooths the decision boundary of a k-NN classifier on two `features`.

    Returns the `report` table with, for each `k`, the number of grid points predicted as malware,
    the number of adjacent point pairs with different predictions, and the test accuracy. A single
    index is reused for all points and values of k.
    """
    if len(set(features)) != 2 or not set(features) <= set(_FEATURES):
        raise ValueError(f"choose two different features of {', '.join(_FEATURES)}")
    _, holdout_df, _, overview = _load_and_split(spark, root, output)
    train_df, test_df = (
        part(holdout_df, name).select("row_id", *features, _LABEL)
        for name in (TRAIN, TEST)
    )
    scale, k_values = MinMax.fit(train_df, features).scale, sorted(set(k_values))

    def score_grid_and_test_set() -> list[DataFrame]:
        points_df, _ = build_mesh_grid(scale(train_df), features)
        queries_df = union_all([points_df, scale(test_df)])
        neighbors_df = with_neighbors(
            queries_df, scale(train_df), "row_id", features, _LABEL, max(k_values)
        )
        predictions_df = predictions_by_k(
            neighbors_df.filter("row_id IS NULL"), k_values
        )
        grid_df = write_table(
            predictions_df.select("k", "point.*", "prediction"),
            f"{output}/decision_grid",
        )
        return [
            grid_df,
            k_sweep(neighbors_df.filter("row_id IS NOT NULL"), _LABEL, k_values),
        ]

    def write_summary_tables() -> None:
        scaling_effect_df = scaling_effect(
            test_df, train_df, "row_id", features, NEIGHBORS
        )
        write_tables(spark, overview | {"scaling_effect": scaling_effect_df}, output)

    (grid_df, scores_df), _ = run_concurrently(
        spark, score_grid_and_test_set, write_summary_tables
    )
    malware_counts_df = grid_df.groupBy("k").agg(
        expr(f"count_if(prediction = {MALWARE}) AS n_malware_points")
    )
    report_df = (
        malware_counts_df.join(boundary_lengths(grid_df, "k"), "k")
        .join(scores_df, "k")
        .selectExpr(
            "k",
            f"{train_df.count()}L AS n_train",
            "tn + fp + fn + tp AS n_test",
            "n_malware_points",
            "n_boundary_pairs",
            "accuracy AS test_accuracy",
        )
    )
    return write_table(report_df, f"{output}/report")


def _load_and_split(
    spark: SparkSession, root: str, output: str
) -> tuple[DataFrame, DataFrame, DataFrame, dict[str, DataFrame]]:
    """Return the usable rows, their 80/20 and 70/15/15 splits, and overview tables with sizes."""
    loaded = load_flow_table(spark, root, output, TCP_MALWARE_TASK)
    flows_df = repartition_if_small(
        loaded.table.select("row_id", *_FEATURES, _LABEL), "row_id", store=True
    )
    split_fns = stratified_split, three_way_split
    split_tasks = (
        partial(split_fn, flows_df, "row_id", _LABEL) for split_fn in split_fns
    )
    holdout_df, three_way_df = run_concurrently(spark, *split_tasks)

    def get_sizes(split_df: DataFrame, *split_names: str) -> DataFrame:
        renamed_df = split_df.withColumnRenamed("split", "dataset")
        return table_shapes(renamed_df, dict.fromkeys(split_names, len(_FEATURES)))

    split_sizes = {
        "80/20": get_sizes(holdout_df, TRAIN, TEST),
        "70/15/15": get_sizes(three_way_df, TRAIN, VALID, TEST),
    }
    overview = loaded.overview() | {"split_sizes": union_tagged(split_sizes, "split")}
    return flows_df, holdout_df, three_way_df, overview


def _write_profile_tables(
    rows: DataFrame, overview: dict[str, DataFrame], output: str
) -> None:
    tables = overview | {
        "class_counts": class_counts(rows, _LABEL),
        "feature_summaries": describe(rows, _FEATURES),
        "histograms": compute_histograms(rows, _FEATURES),
        "correlations": correlation_matrix(rows, [*_FEATURES, _LABEL]),
    }
    write_tables(rows.sparkSession, tables, output)


def _evaluate_on_test_set(
    rows: DataFrame, output: str, compared: Sequence[str], boundary_k: int
) -> DataFrame:
    train_df = part(rows, TRAIN)
    test_df = part(rows, TEST)
    scaler = MinMax.fit(train_df, _FEATURES)

    def predict() -> DataFrame:
        neighbors_df = with_neighbors(
            scaler.scale(test_df),
            scaler.scale(train_df),
            "row_id",
            _FEATURES,
            _LABEL,
            NEIGHBORS,
        )
        classes = class_labels(train_df, _LABEL)
        probabilities_df = class_probabilities(
            neighbors_df.select("row_id", "neighbors"), classes
        )
        probabilities_df.write.parquet(f"{output}/probabilities")
        predictions_df = with_prediction(neighbors_df).select(
            "row_id", _LABEL, "prediction"
        )
        return write_table(predictions_df, f"{output}/predictions")

    def compare_scaling() -> None:
        features = select_features(train_df, compared).columns
        scaling_effect_df = scaling_effect(
            test_df, train_df, "row_id", features, NEIGHBORS
        )
        scaling_effect_df.write.parquet(f"{output}/scaling_effect")

    def write_decision_grid() -> None:
        classifier = neighbor_classifier("row_id", boundary_k)
        grid_df = decision_grid(scaler.scale(train_df), _FEATURES, _LABEL, classifier)
        grid_df.write.parquet(f"{output}/decision_grid")

    predictions_df, *_ = run_concurrently(
        rows.sparkSession, predict, compare_scaling, write_decision_grid
    )
    return binary_scores(predictions_df, _LABEL)


def _tune_k(rows: DataFrame, output: str) -> DataFrame:
    rows = MinMax.fit(part(rows, TRAIN), _FEATURES).scale(rows)
    neighbors_df = with_neighbors(
        part(rows, VALID),
        part(rows, TRAIN),
        "row_id",
        _FEATURES,
        _LABEL,
        max(NEIGHBOR_COUNTS),
    )
    sweep_df = write_table(
        k_sweep(neighbors_df, _LABEL, NEIGHBOR_COUNTS), f"{output}/k_sweep"
    )
    best_k(sweep_df).write.parquet(f"{output}/best_k")
    return sweep_df
