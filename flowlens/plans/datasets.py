"""Dataset loaders for the reports: a materialized feature table per task, and its splits."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.scoring import build_holdout_split
from flowlens.operators.features import (
    TCP_FEATURES,
    build_profile_table,
    materialize_feature_table,
)
from flowlens.operators.scaling import MinMax
from flowlens.operators.splits import (
    STRATIFIED_SEED,
    TRAIN,
    part,
    precomputed_shuffle_key,
    stratified_split,
    three_way_split,
)
from flowlens.schema import FLOW_COLUMNS
from flowlens.settings import Task
from flowlens.sources.tables import read_archived_flows


def task_rows(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    """Load `flow_id` and the task's feature and label columns."""
    columns = ["flow_id", *task.features, task.label]
    return materialize_feature_table(
        read_archived_flows(spark, data_dir), task.feature_set, columns
    )


def load_profiling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all TCP flows as numeric features, with invalid values set to null."""
    profile_df = build_profile_table(read_archived_flows(spark, data_dir), TCP_FEATURES)
    return profile_df.select("flow_id", *FLOW_COLUMNS, "malware")


def holdout_rows(
    spark: SparkSession, data_dir: str, task: Task, *extra: str
) -> DataFrame:
    """Load a task's rows and any `extra` columns with the 80/20 holdout split used by the trees."""
    return build_holdout_split(read_archived_flows(spark, data_dir), task, *extra)


def load_stratified_split(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load `flow_id`, `malware` and `columns` of the valid TCP flows with a stratified 80/20 split."""
    return stratified_split(
        _load_tcp_rows(spark, data_dir, *columns), "flow_id", "malware"
    )


def load_three_way_split(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the valid TCP flows with the stratified 70/15/15 split used for model tuning."""
    return three_way_split(
        _load_tcp_rows(spark, data_dir, *columns), "flow_id", "malware"
    )


def scale_flow_features(split_df: DataFrame) -> DataFrame:
    """Min-max scale the flow columns, fitting the scaler on the training split."""
    features = [name for name in split_df.columns if name in FLOW_COLUMNS]
    return MinMax.fit(part(split_df, TRAIN), features).scale(split_df)


def _load_tcp_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    flows_df = read_archived_flows(spark, data_dir)
    shuffle_key = precomputed_shuffle_key("flow_id", STRATIFIED_SEED)
    return materialize_feature_table(
        flows_df, TCP_FEATURES, ["flow_id", "malware", *columns], shuffle_key
    )
