"""Tests that reports have the expected shape when the training data is empty or nearly empty."""

import random

import pytest

from flowlens.plans import boundaries, neighbors, profiles, sampling, sensors, trees
from flowlens.schema import REPORT_SCHEMA
from flowlens.streaming import monitoring
from flowlens.streaming.common import read_parquet_stream
from tests import made_up


@pytest.fixture(scope="module", params=[0, 2], ids=["no flows", "one test flow"])
def data_dir(request, tmp_path_factory):
    base_flow = made_up.make_flow(random.Random(1))
    flows = [
        {"flow_id": i, "source_file": "Benign/chat_TCP.csv", "row_no": i} | base_flow
        for i in range(request.param)
    ]
    return made_up.write_data_folder(tmp_path_factory.mktemp("tiny"), flows)


@pytest.mark.parametrize(
    ("plan", "n_rows"),
    [
        (profiles.describe_features, 14),
        (profiles.correlation_matrix, 225),
        (sampling.table_shape, 5),
        (sampling.minmax_fit, 14),
        (neighbors.knn_scores, 1),
        (neighbors.knn_k_sweep, 26),
        (boundaries.knn_decision_grid, 0),
        (trees.app_confusion_matrix, 0),
        (trees.malware_repeated_holdout, 0),
        (trees.malware_depth_sweep, 0),
        (trees.pruning_path, 0),
        (trees.malware_pruning_sweep, 0),
        (trees.malware_tree_binned, 0),
        (trees.feature_importance, 0),
        (trees.prediction_stability, 0),
        (trees.unseen_malware_recall, 0),
        (sensors.score_sensor_flows, 0),
    ],
)
def test_row_count(results, plan, n_rows):
    assert results[plan].result().num_rows == n_rows


def test_stream_handles_empty_tree(spark, data_dir, tmp_path):
    made_up.write_parquet(
        tmp_path / "in" / "0.parquet", made_up.reports(), REPORT_SCHEMA
    )
    reports_df = read_parquet_stream(spark, f"{tmp_path}/in", REPORT_SCHEMA)
    output_dir = f"{tmp_path}/out"
    model = trees.fit_live_tree(spark, data_dir)
    monitoring.count_classes_hourly(reports_df, model, output_dir).awaitTermination()
    assert monitoring.hourly_class_counts_table(spark, output_dir).read().count() == 0
