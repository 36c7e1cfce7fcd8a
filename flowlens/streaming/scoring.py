"""Exactly-once scoring of live sensor reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, try_divide
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.features import try_cast_features
from flowlens.operators.neighbors.index import NeighborIndex
from flowlens.operators.neighbors.votes import count_votes
from flowlens.operators.scaling import MinMax
from flowlens.operators.trees.model import TreeModel
from flowlens.schema import ADDRESS_COLUMNS, FLOW_COLUMNS, MALWARE, MEASURE_COLUMNS
from flowlens.sources.stored import AppendTable
from flowlens.streaming.common import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_reports,
    start,
)

_ID_COLUMNS = ("report_id", "conversation_id")
_ID_SCHEMA = "report_id bigint, conversation_id bigint"


def score_with_tree(
    reports: DataFrame,
    model_path: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score a report stream with a saved malware decision tree, writing each leaf and prediction."""
    spark = reports.sparkSession
    model = TreeModel.load(spark, model_path)
    table = tree_predictions_table(spark, output_dir)

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(
            model.predict(batch_df).select(*_ID_COLUMNS, "leaf", "prediction"),
            batch_name,
        )

    unique_reports = deduplicate_reports(reports.select(*_ID_COLUMNS, *MEASURE_COLUMNS))
    return start(unique_reports, append_batch, table.has, output_dir, options)


def tree_predictions_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Open the output table of `score_with_tree`; invalid measures give a null prediction."""
    return AppendTable(
        spark, f"{output_dir}/table", f"{_ID_SCHEMA}, leaf string, prediction int"
    )


def score_with_neighbors(
    reports: DataFrame,
    index: NeighborIndex,
    scaler: MinMax,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write a k-NN prediction, based on archived flows, for every TCP report in a stream.

    `index` must contain flows scaled by `scaler` and stay open while the job runs. Each batch
    reads only the shards needed for its reports.
    """
    table = neighbor_predictions_table(reports.sparkSession, output_dir)
    probability = try_divide(count_votes(MALWARE), array_size("neighbors"))
    score_columns = probability.alias("malware_probability"), (probability > 0.5).cast(
        "int"
    ).alias("prediction")

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(
            index.search(batch_df).select(*_ID_COLUMNS, *score_columns), batch_name
        )

    tcp_reports = reports.filter("protocol = 'TCP'").select(*_ID_COLUMNS, *FLOW_COLUMNS)
    scaled_reports = scaler.scale(
        try_cast_features(deduplicate_reports(tcp_reports), ADDRESS_COLUMNS)
    )
    return start(scaled_reports, append_batch, table.has, output_dir, options)


def neighbor_predictions_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Open the output table of `score_with_neighbors`; invalid features give a null prediction."""
    schema = f"{_ID_SCHEMA}, malware_probability double, prediction int"
    return AppendTable(spark, f"{output_dir}/table", schema)
