"""Dataset splitting, sampling and feature scaling for model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import splits
from flowlens.operators.classes import class_counts
from flowlens.operators.features import (
    ALL_MEASURES,
    TCP_FEATURES,
    build_feature_table,
    materialize_feature_table,
)
from flowlens.operators.scaling import MinMax
from flowlens.operators.shapes import table_shapes
from flowlens.operators.splits import TEST, TRAIN, VALID, part, sample_exactly
from flowlens.plans.datasets import (
    scale_flow_features,
    load_stratified_split,
    load_three_way_split,
)
from flowlens.schema import FLOW_COLUMNS, MEASURE_COLUMNS
from flowlens.settings import SAMPLE_ROWS
from flowlens.sources.tables import read_archived_flows


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled flows into exactly 80% train and 20% test using a seeded shuffle."""
    flows_df = read_archived_flows(spark, data_dir)
    shuffle_key = splits.precomputed_shuffle_key("flow_id", splits.HOLDOUT_SEED)
    features_df = materialize_feature_table(
        flows_df, ALL_MEASURES, ["flow_id", "malware"], shuffle_key
    )
    return splits.holdout_split(features_df, "flow_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split of the TCP flows, stratified by malware label."""
    return load_stratified_split(spark, data_dir)


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 70/15/15 train/validation/test split of TCP flows, stratified by malware label."""
    return load_three_way_split(spark, data_dir)


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 60 training flows."""
    train_df = part(load_stratified_split(spark, data_dir, *FLOW_COLUMNS), TRAIN)
    sample_df = sample_exactly(train_df, "flow_id", SAMPLE_ROWS)
    return sample_df.select("flow_id", "draw", *FLOW_COLUMNS, "malware")


def sample_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sample's class distribution, to check that it is representative."""
    train_df = part(load_stratified_split(spark, data_dir), TRAIN)
    return class_counts(sample_exactly(train_df, "flow_id", SAMPLE_ROWS), "malware")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of both feature tables and the train, validation and test splits."""
    all_protocols_df = build_feature_table(
        read_archived_flows(spark, data_dir), ALL_MEASURES
    ).selectExpr(f"'{ALL_MEASURES.name}' AS dataset", "malware")
    tcp_df = load_three_way_split(spark, data_dir).selectExpr(
        f"explode(array('{TCP_FEATURES.name}', split))", "malware"
    )
    feature_counts = dict.fromkeys(
        (TCP_FEATURES.name, TRAIN, VALID, TEST), len(FLOW_COLUMNS)
    )
    return table_shapes(
        all_protocols_df.union(tcp_df),
        feature_counts | {ALL_MEASURES.name: len(MEASURE_COLUMNS)},
    )


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's minimum and maximum on the training split only."""
    train_df = part(load_stratified_split(spark, data_dir, *FLOW_COLUMNS), TRAIN)
    return MinMax.fit(train_df, FLOW_COLUMNS).table(spark)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the train and test flows using bounds fitted on the training split."""
    scaled_df = scale_flow_features(
        load_stratified_split(spark, data_dir, *FLOW_COLUMNS)
    )
    return scaled_df.select("flow_id", "split", "malware", *FLOW_COLUMNS)
