"""Decision boundaries of malware classifiers over the first two scaled TCP features."""

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.decision_grid import (
    Classifier,
    decision_grid,
    neighbor_classifier,
    tree_classifier,
)
from flowlens.operators.splits import TRAIN, part
from flowlens.plans.datasets import scale_flow_features, load_stratified_split
from flowlens.schema import FLOW_COLUMNS

AXES = FLOW_COLUMNS[:2]


def classifier_decision_grid(
    spark: SparkSession, data_dir: str, classifier: Classifier | Estimator | None = None
) -> DataFrame:
    """Compute the decision grid of `classifier`, which defaults to a random forest."""
    train_df = part(
        scale_flow_features(load_stratified_split(spark, data_dir, *AXES)), TRAIN
    )
    return decision_grid(
        train_df, AXES, "malware", classifier or RandomForestClassifier(seed=0)
    )


def knn_decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision grid of a 1-nearest-neighbour classifier."""
    return classifier_decision_grid(
        spark, data_dir, neighbor_classifier("flow_id", k=1)
    )


def tree_decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision grid of a fully grown decision tree."""
    return classifier_decision_grid(spark, data_dir, tree_classifier())
