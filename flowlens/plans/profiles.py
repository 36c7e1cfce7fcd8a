"""Data profiling reports for exploring the archive before training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowlens.functions.paths import ALL_FILES
from flowlens.operators import classes, correlation, profile
from flowlens.operators.columns import union_tagged
from flowlens.operators.features import (
    ALL_MEASURES,
    TCP_FEATURES,
    FeatureSet,
    build_feature_table,
)
from flowlens.operators.shapes import rows_per_file
from flowlens.plans.datasets import load_profiling_rows
from flowlens.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_local_dataframe,
    snapshot,
)
from flowlens.schema import FLOW_COLUMNS
from flowlens.settings import APP_TASK, MALWARE_TASK, TCP_MALWARE_TASK
from flowlens.sources.tables import read_archived_flows, read_capture_files


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture file's row count, column count and labels, including header-only files."""
    flows_df = read_archived_flows(spark, data_dir)
    files_df = read_capture_files(spark, data_dir)
    return rows_per_file(flows_df, files_df).filter(ALL_FILES.matches())


def class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the applications in sorted order, with the class index that models assign to each."""
    features_df = build_feature_table(
        read_archived_flows(spark, data_dir), TCP_FEATURES
    )
    return classes.class_catalog(features_df, "app")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class to show the class imbalance in each of the three learning tasks."""
    flows_df = read_archived_flows(spark, data_dir)

    def count_labels(feature_set: FeatureSet) -> tuple[FeatureSet, DataFrame]:
        features_df = build_feature_table(flows_df, feature_set)
        return feature_set, checkpoint(features_df.groupBy("malware", "app").count())

    counts = dict(
        run_concurrently(
            spark, *(partial(count_labels, s) for s in (ALL_MEASURES, TCP_FEATURES))
        )
    )
    tables = {
        task.name: classes.class_counts(
            counts[task.feature_set], task.label, col("count")
        )
        for task in (MALWARE_TASK, TCP_MALWARE_TASK, APP_TASK)
    }
    return union_tagged(tables, "task")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each TCP feature's count, mean, standard deviation, min, max and exact quartiles."""
    return profile.describe(
        snapshot(load_profiling_rows(spark, data_dir)), FLOW_COLUMNS
    )


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each TCP feature's count, min, max and approximate quartiles in a single pass."""
    return profile.describe_approximate(
        load_profiling_rows(spark, data_dir), FLOW_COLUMNS
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 15 equal-width bins for each TCP feature."""
    return profile.compute_histograms(
        snapshot(load_profiling_rows(spark, data_dir)), FLOW_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the TCP features and the malware label."""
    profile_df = load_profiling_rows(spark, data_dir)
    return correlation.correlation_matrix(profile_df, [*FLOW_COLUMNS, "malware"])


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of TCP features that are so strongly correlated that one is redundant."""
    return correlation.find_collinear_pairs(
        load_profiling_rows(spark, data_dir), FLOW_COLUMNS
    )


def drop_collinear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the TCP `flows` without redundant features, and report which were kept or dropped."""
    features_df = load_profiling_rows(spark, data_dir).drop("malware")
    redundant_features = correlation.find_redundant_features(features_df, FLOW_COLUMNS)
    output = output or new_scratch_path(spark, "narrow-flows")
    features_df.drop(*redundant_features).write.parquet(f"{output}/flows")
    report_rows = [
        (name, name not in redundant_features, redundant_features.get(name))
        for name in FLOW_COLUMNS
    ]
    return create_local_dataframe(
        spark, report_rows, "feature string, kept boolean, dropped_by string"
    )
