"""Reports for the k-nearest-neighbour (kNN) malware classifier on the archived TCP flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowlens.operators.classes import class_labels
from flowlens.operators.columns import union_tagged
from flowlens.operators.correlation import find_redundant_features
from flowlens.operators.metrics import (
    binary_scores,
    confusion_matrix,
    contingency_table,
)
from flowlens.operators.neighbors import votes
from flowlens.operators.neighbors.comparison import scaling_effect
from flowlens.operators.neighbors.distances import (
    CANBERRA,
    EUCLIDEAN,
    MANHATTAN,
    DistanceMetric,
)
from flowlens.operators.neighbors.index import (
    NeighborIndex,
    explode_neighbors,
    with_neighbors,
)
from flowlens.operators.scaling import MinMax
from flowlens.operators.splits import TEST, TRAIN, VALID, part
from flowlens.operators.trees.growth import fit_tree
from flowlens.plans.datasets import (
    load_profiling_rows,
    scale_flow_features,
    load_stratified_split,
    load_three_way_split,
)
from flowlens.runtime import run_concurrently
from flowlens.schema import ADDRESS_COLUMNS, BENIGN, FLOW_COLUMNS, MALWARE
from flowlens.settings import NEIGHBOR_COUNTS, NEIGHBORS

# Maximum relative distance error of an approximate neighbour compared with the exact one.
APPROXIMATION = 1.0


def build_live_index(
    spark: SparkSession, data_dir: str
) -> tuple[NeighborIndex, MinMax]:
    """Return an index of the scaled training flows and the fitted scaler, for scoring live traffic."""
    train_df = part(load_stratified_split(spark, data_dir, *FLOW_COLUMNS), TRAIN)
    scaler = MinMax.fit(train_df, FLOW_COLUMNS)
    return (
        NeighborIndex(
            scaler.scale(train_df), "flow_id", FLOW_COLUMNS, "malware", NEIGHBORS
        ),
        scaler,
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test flow to its five exact nearest neighbours in the training set."""
    return explode_neighbors(_search(_load_scaled_rows(spark, data_dir)), "flow_id")


def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test flow to five approximate nearest neighbours, shuffling less between cells."""
    neighbors_df = _search(_load_scaled_rows(spark, data_dir), epsilon=APPROXIMATION)
    return explode_neighbors(neighbors_df, "flow_id")


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flow's label by majority vote of its five nearest neighbours."""
    predictions_df = _with_prediction(_search(_load_scaled_rows(spark, data_dir)))
    return predictions_df.select("flow_id", "malware", "prediction")


def knn_predict_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flow's label by majority vote of five approximate nearest neighbours."""
    neighbors_df = _search(_load_scaled_rows(spark, data_dir), epsilon=APPROXIMATION)
    malware_votes = votes.count_votes(MALWARE).alias("malware_votes")
    return _with_prediction(neighbors_df).select(
        "flow_id", "malware", malware_votes, "prediction"
    )


def knn_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test flow's class probabilities as vote fractions of its five nearest neighbours."""
    scaled_df = _load_scaled_rows(spark, data_dir)
    neighbors_df = _search(scaled_df).select("flow_id", "neighbors")
    return votes.class_probabilities(
        neighbors_df, class_labels(part(scaled_df, TRAIN), "malware")
    )


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kNN confusion matrix on the test set."""
    scaled_df = _load_scaled_rows(spark, data_dir)
    predictions_df = _with_prediction(_search(scaled_df))
    return confusion_matrix(
        predictions_df, "malware", class_labels(part(scaled_df, TRAIN), "malware")
    )


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kNN accuracy, recall and precision on the test set."""
    return binary_scores(
        _with_prediction(_search(_load_scaled_rows(spark, data_dir))), "malware"
    )


def knn_scores_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test scores per application, to locate false negatives and false positives."""
    neighbors_df = _search(_load_scaled_rows(spark, data_dir, "app"))
    return binary_scores(_with_prediction(neighbors_df), "malware", ["app"])


def knn_scaling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test flow's neighbours with and without scaling, using only the two addresses."""
    split_df = load_stratified_split(spark, data_dir, *ADDRESS_COLUMNS)
    return scaling_effect(
        part(split_df, TEST),
        part(split_df, TRAIN),
        "flow_id",
        ADDRESS_COLUMNS,
        NEIGHBORS,
    )


def knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation scores for every odd k from 1 to 51, using a single neighbour search."""
    scaled_df = scale_flow_features(
        load_three_way_split(spark, data_dir, *FLOW_COLUMNS)
    )
    neighbors_df = _search(scaled_df, [VALID], k=max(NEIGHBOR_COUNTS))
    return votes.k_sweep(neighbors_df, "malware", NEIGHBOR_COUNTS)


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of k with the best validation recall, precision and accuracy."""
    return votes.best_k(knn_k_sweep(spark, data_dir))


def knn_tuned_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test scores at the k with the best validation recall."""
    return _evaluate_tuned_model(spark, data_dir, EUCLIDEAN)


def knn_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuned test scores with votes weighted by inverse distance."""
    return _evaluate_tuned_model(spark, data_dir, EUCLIDEAN, weighted=True)


def knn_canberra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuned test scores with Canberra distance, which normalizes differences by magnitude."""
    return _evaluate_tuned_model(spark, data_dir, CANBERRA)


def knn_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuned test scores with Manhattan distance, which is less sensitive to any one feature."""
    return _evaluate_tuned_model(spark, data_dir, MANHATTAN)


def knn_without_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare kNN scores with and without the redundant features."""
    scaled_df, redundant_features = run_concurrently(
        spark,
        lambda: _load_scaled_rows(spark, data_dir),
        lambda: find_redundant_features(
            load_profiling_rows(spark, data_dir), FLOW_COLUMNS
        ),
    )

    def evaluate(dropped_features: Sequence[str]) -> DataFrame:
        predictions_df = _with_prediction(_search(scaled_df.drop(*dropped_features)))
        n_features = lit(len(FLOW_COLUMNS) - len(dropped_features)).alias("n_features")
        return binary_scores(predictions_df, "malware").select(n_features, "*")

    full_df, reduced_df = run_concurrently(
        spark, lambda: evaluate([]), lambda: evaluate(list(redundant_features))
    )
    return union_tagged({"all": full_df, "reduced": reduced_df}, "feature_set")


def tree_versus_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate true labels, decision tree predictions and kNN predictions on the test set."""
    split_df = load_stratified_split(spark, data_dir, *FLOW_COLUMNS)
    train_df = part(split_df, TRAIN)
    tree, scaler = run_concurrently(
        spark,
        lambda: fit_tree(train_df, FLOW_COLUMNS, "malware"),
        lambda: MinMax.fit(train_df, FLOW_COLUMNS),
    )
    tree_predictions_df = tree.predict(part(split_df, TEST)).withColumnRenamed(
        "prediction", "tree_prediction"
    )
    queries_df = scaler.scale(
        tree_predictions_df.select("malware", "tree_prediction", *FLOW_COLUMNS)
    )
    scaled_train_df = scaler.scale(train_df)
    neighbors_df = with_neighbors(
        queries_df, scaled_train_df, "flow_id", FLOW_COLUMNS, "malware", NEIGHBORS
    )
    labels = [] if tree.is_empty else [BENIGN, MALWARE]
    axes = dict.fromkeys(("malware", "tree_prediction", "knn_prediction"), labels)
    return contingency_table(
        neighbors_df.withColumn("knn_prediction", votes.vote()), axes, "n_rows"
    )


def _with_prediction(neighbors_df: DataFrame) -> DataFrame:
    """Add the majority-vote prediction, defaulting to benign if the training set is empty."""
    return votes.with_prediction(neighbors_df).fillna(BENIGN, "prediction")


def _load_scaled_rows(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return scale_flow_features(
        load_stratified_split(spark, data_dir, *FLOW_COLUMNS, *extra)
    )


def _search(
    split_df: DataFrame,
    query_splits: Sequence[str] = (TEST,),
    k: int = NEIGHBORS,
    metric: DistanceMetric = EUCLIDEAN,
    epsilon: float = 0.0,
) -> DataFrame:
    """Find the nearest training rows for `query_splits`, using the flow columns in `split_df`."""
    features = [name for name in split_df.columns if name in FLOW_COLUMNS]
    queries_df = part(split_df, *query_splits)
    train_df = part(split_df, TRAIN)
    return with_neighbors(
        queries_df, train_df, "flow_id", features, "malware", k, metric, epsilon
    )


def _evaluate_tuned_model(
    spark: SparkSession, data_dir: str, metric: DistanceMetric, weighted: bool = False
) -> DataFrame:
    scaled_df = scale_flow_features(
        load_three_way_split(spark, data_dir, *FLOW_COLUMNS)
    )
    neighbors_df = _search(scaled_df, [VALID, TEST], max(NEIGHBOR_COUNTS), metric)
    return votes.tuned_test_scores(neighbors_df, "malware", NEIGHBOR_COUNTS, weighted)
