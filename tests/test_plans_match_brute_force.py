"""Check reports with no SQL equivalent against brute-force results or their error bounds."""

import math
import os

import pytest

from flowlens.plans import (
    boundaries,
    neighbors,
    neighbors_sql,
    profiles,
    sensors,
    trees,
)
from flowlens.plans.archive_sql import FEATURE_TABLES
from flowlens.plans.profiles_sql import PROFILE_TABLES
from flowlens.schema import FLOW_COLUMNS
from tests import brute_force as slow
from tests.expected import get_expected_reports
from tests.support import assert_rows_equal, run_sql, to_tuples

EXACT_PLANS = [
    trees.malware_tree_fit,
    trees.app_tree_fit,
    trees.tree_fit_pruned,
    trees.app_tree_fit_pruned,
    trees.malware_tree_nodes,
    trees.app_tree_nodes,
    trees.malware_tree_predict,
    trees.app_tree_predict,
    trees.malware_tree_scores,
    trees.app_tree_scores,
    trees.app_confusion_matrix,
    trees.app_class_scores,
    trees.root_feature,
    trees.app_root_feature,
    trees.malware_root_stability,
    trees.app_root_stability,
    trees.malware_repeated_holdout,
    trees.app_repeated_holdout,
    trees.malware_depth_sweep,
    trees.app_depth_sweep,
    trees.malware_pruning_sweep,
    trees.app_pruning_sweep,
    trees.pruning_path,
    trees.tree_tuned_test_scores,
    trees.spot_check,
    trees.feature_importance,
    trees.prediction_stability,
    trees.unseen_malware_recall,
    boundaries.tree_decision_grid,
    boundaries.knn_decision_grid,
    neighbors.tree_versus_knn,
    sensors.score_sensor_flows,
    sensors.retrain_with_reviews,
]


@pytest.mark.parametrize("plan", EXACT_PLANS)
def test_report_matches_brute_force(results, data_dir, plan):
    assert_rows_equal(
        results[plan].result(), getattr(get_expected_reports(data_dir), plan.__name__)()
    )


@pytest.mark.parametrize(
    ("plan", "label"),
    [(trees.malware_tree_binned, "malware"), (trees.app_tree_binned, "app")],
)
def test_binned_tree_accuracy_is_within_tolerance(results, data_dir, plan, label):
    metrics = getattr(get_expected_reports(data_dir), label)
    rows = to_tuples(results[plan].result())
    assert sorted(row[:2] for row in rows) == sorted(
        (r["flow_id"], r[label]) for r in metrics.test
    )
    accuracy = sum(actual == predicted for _, actual, predicted in rows) / len(rows)
    assert accuracy >= metrics.accuracies(metrics.tree)[1] - 0.02 - 1 / math.sqrt(
        len(rows)
    )


@pytest.mark.parametrize("label", ["malware", "app"])
def test_binned_tree_accuracy_is_within_tolerance_on_largest_sample(spark, label):
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = to_tuples(getattr(trees, f"{label}_tree_binned")(spark, sample_dir))
    exact = (
        getattr(trees, f"{label}_tree_scores")(spark, sample_dir)
        .filter("split = 'test'")
        .first()
    )
    accuracy = sum(actual == predicted for _, actual, predicted in rows) / len(rows)
    assert accuracy >= exact.accuracy - 0.02


@pytest.mark.parametrize("plan", [neighbors.knn_join_approx])
def test_approximate_neighbors_have_correct_distances_and_high_recall(
    results, data_dir, plan
):
    train, test = slow.split_stratified(get_expected_reports(data_dir).tcp, "flow_id")
    points = {
        row["flow_id"]: [row[name] for name in FLOW_COLUMNS]
        for row in slow.min_max_scale(train, train + test, FLOW_COLUMNS)
    }
    exact = {
        row[:2]: row[3]
        for row in to_tuples(run_sql(neighbors_sql.NEAREST_NEIGHBORS, data_dir))
    }
    pairs = to_tuples(results[plan].result())
    assert sorted(pair[:2] for pair in pairs) == sorted(exact)
    assert len({(query, neighbor) for query, _, neighbor, _ in pairs}) == len(pairs)
    for query, rank, neighbor, distance in pairs:
        assert distance == pytest.approx(math.dist(points[query], points[neighbor]))
    assert sum(
        distance <= exact[query, 5] for query, *_, distance in pairs
    ) >= 0.95 * len(pairs)


@pytest.mark.parametrize("plan", [neighbors.knn_predict_approx])
def test_approximate_predictions_are_within_tolerance(results, data_dir, plan):
    exact = {
        row[0]: row[2]
        for row in to_tuples(run_sql(neighbors_sql.PREDICTIONS, data_dir))
    }
    rows = to_tuples(results[plan].result())
    assert sorted(row[0] for row in rows) == sorted(exact)
    assert all(prediction == (votes >= 3) for *_, votes, prediction in rows)
    mismatch_rate = sum(row[3] != exact[row[0]] for row in rows) / len(rows)
    assert mismatch_rate <= 0.03 + 1 / math.sqrt(len(rows))


@pytest.mark.parametrize("plan", [profiles.describe_features_approx])
def test_approximate_quartiles_meet_rank_error_bound(results, data_dir, plan):
    sql = f"WITH {FEATURE_TABLES}, {PROFILE_TABLES} SELECT feature, list(v) FROM cells GROUP BY 1"
    values_by_feature = dict(to_tuples(run_sql(sql, data_dir)))
    rows = to_tuples(results[plan].result())
    assert sorted(row[0] for row in rows) == sorted(FLOW_COLUMNS)
    for feature, n, low, *quartiles, high in rows:
        values = values_by_feature[feature]
        assert (n, low, high) == (len(values), min(values), max(values))
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.001) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.001) * n - 1
            )


@pytest.mark.parametrize("plan", [boundaries.classifier_decision_grid])
def test_default_classifier_labels_every_grid_point(results, plan):
    rows = to_tuples(results[plan].result())
    assert len({row[:2] for row in rows}) == len(rows) == 200 * 200
    assert {row[-1] for row in rows} <= {0, 1}
