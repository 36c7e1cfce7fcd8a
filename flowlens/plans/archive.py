"""Reports that label, index and clean the archived flows."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.addresses import parse_address
from flowlens.functions.labels import binary_label
from flowlens.operators.columns import union_tagged
from flowlens.operators.features import (
    ALL_MEASURES,
    FILE_ORDER,
    TCP_FEATURES,
    get_dropped_flows,
    build_feature_table,
    skip_first_rows,
    with_labels,
)
from flowlens.operators.ordering import head_and_tail, rows_at, with_positions
from flowlens.runtime import repartition_if_small
from flowlens.schema import FLOW_COLUMNS, MEASURE_COLUMNS
from flowlens.settings import SPOT_CHECK_POSITIONS
from flowlens.sources.tables import (
    read_archived_flows,
    flow_reviews,
    read_sensor_reports,
)


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flow's malware label from its directory and its application from its file name."""
    return with_labels(
        read_archived_flows(spark, data_dir).select("flow_id", "source_file")
    )


def skip_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived flows without the first data row of each capture file."""
    return skip_first_rows(read_archived_flows(spark, data_dir))


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flow a consecutive row ID, ordered by file and row number."""
    keys_df = read_archived_flows(spark, data_dir).select(
        "flow_id", "source_file", "row_no"
    )
    return with_positions(keys_df, FILE_ORDER)


def encode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both addresses into IP version, hex string and numeric value (all null if invalid)."""
    parsed_df = repartition_if_small(
        read_archived_flows(spark, data_dir), "flow_id"
    ).select(
        "flow_id",
        *(parse_address(f"address_{endpoint}").alias(endpoint) for endpoint in "ab"),
    )
    field_names = "version", "hex", "number"
    field_exprs = [
        f"{endpoint}.{name} AS {name}_{endpoint}"
        for endpoint in "ab"
        for name in field_names
    ]
    return parsed_df.selectExpr("flow_id", *field_exprs)


def malware_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the malware tree's input: twelve measures and a binary label, for all protocols."""
    features_df = build_feature_table(
        read_archived_flows(spark, data_dir), ALL_MEASURES
    )
    return features_df.select("flow_id", *MEASURE_COLUMNS, "malware")


def tcp_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the other models' input: all 14 TCP flow columns as numeric features, and both labels."""
    features_df = build_feature_table(
        read_archived_flows(spark, data_dir), TCP_FEATURES
    )
    return features_df.select("flow_id", *FLOW_COLUMNS, "malware", "app")


def unusable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flows dropped from each feature table, with the reason."""
    flows_df = read_archived_flows(spark, data_dir)
    dropped_dfs = {
        feature_set.name: get_dropped_flows(flows_df, feature_set)
        for feature_set in (ALL_MEASURES, TCP_FEATURES)
    }
    return union_tagged(dropped_dfs, "feature_table").select(
        "feature_table", "flow_id", "source_file", "reason", "bad_column"
    )


def union_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived and sensor flows, filling missing columns with null."""
    tables = {
        "flows": read_archived_flows(spark, data_dir),
        "sensor_flows": read_sensor_reports(spark, data_dir),
    }
    union_df = union_tagged(tables, "origin")
    return union_df.select(
        *(name for name in union_df.columns if name not in FLOW_COLUMNS), *FLOW_COLUMNS
    )


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the spot-check rows of the malware feature table by position."""
    features_df = build_feature_table(
        read_archived_flows(spark, data_dir), ALL_MEASURES
    )
    spot_check_df = rows_at(features_df, FILE_ORDER, SPOT_CHECK_POSITIONS)
    return spot_check_df.select(
        "ordinal", "row_id", "flow_id", *MEASURE_COLUMNS, "malware"
    )


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the malware feature table in file order."""
    features_df = build_feature_table(
        read_archived_flows(spark, data_dir), ALL_MEASURES
    )
    return head_and_tail(features_df, FILE_ORDER).select(
        "side", "row_id", "flow_id", *MEASURE_COLUMNS, "malware"
    )


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each analyst verdict to a 0/1 label."""
    label = binary_label("verdict").alias("malware")
    return flow_reviews(spark, data_dir).select("review_id", "conversation_id", label)
