"""Check each report against its DuckDB reference query on sample and edge-case data."""

import pytest

from flowlens.plans import (
    archive,
    archive_sql,
    neighbors,
    neighbors_sql,
    profiles,
    profiles_sql,
    sampling,
    sampling_sql,
    sensors,
    sensors_sql,
)
from tests.support import assert_tables_equal, run_sql

CASES = [
    (archive.label_from_path, archive_sql.PATH_LABELS),
    (archive.skip_first_row, archive_sql.FLOWS_WITHOUT_FIRST_ROWS),
    (archive.assign_row_id, archive_sql.ROW_IDS),
    (archive.encode_addresses, archive_sql.ENCODED_ADDRESSES),
    (archive.malware_feature_table, archive_sql.MALWARE_FEATURES),
    (archive.tcp_feature_table, archive_sql.TCP_FEATURES),
    (archive.unusable_flows, archive_sql.UNUSABLE_FLOWS),
    (archive.union_flows, archive_sql.ARCHIVED_AND_NEW_FLOWS),
    (archive.lookup_rows, archive_sql.SPOT_CHECK_ROWS),
    (archive.head_tail, archive_sql.HEAD_AND_TAIL),
    (archive.binarize_label, archive_sql.BINARY_VERDICTS),
    (profiles.file_profile, profiles_sql.FILE_PROFILE),
    (profiles.class_catalog, profiles_sql.CLASS_CATALOG),
    (profiles.class_counts, profiles_sql.CLASS_COUNTS),
    (profiles.describe_features, profiles_sql.FEATURE_SUMMARIES),
    (profiles.feature_histograms, profiles_sql.FEATURE_HISTOGRAMS),
    (profiles.correlation_matrix, profiles_sql.CORRELATIONS),
    (profiles.collinear_pairs, profiles_sql.COLLINEAR_PAIRS),
    (profiles.drop_collinear, profiles_sql.KEPT_FEATURES),
    (sampling.holdout_split, sampling_sql.HOLDOUT_SPLIT),
    (sampling.stratified_split, sampling_sql.STRATIFIED_SPLIT),
    (sampling.three_way_split, sampling_sql.THREE_WAY_SPLIT),
    (sampling.sample_n, sampling_sql.TRAINING_SAMPLE),
    (sampling.sample_class_counts, sampling_sql.SAMPLE_CLASS_COUNTS),
    (sampling.table_shape, sampling_sql.TABLE_SHAPES),
    (sampling.minmax_fit, sampling_sql.TRAINING_BOUNDS),
    (sampling.minmax_scale, sampling_sql.SCALED_FLOWS),
    (neighbors.knn_join, neighbors_sql.NEAREST_NEIGHBORS),
    (neighbors.knn_predict, neighbors_sql.PREDICTIONS),
    (neighbors.knn_proba, neighbors_sql.PROBABILITIES),
    (neighbors.knn_confusion_matrix, neighbors_sql.CONFUSION_MATRIX),
    (neighbors.knn_scores, neighbors_sql.SCORES),
    (neighbors.knn_scores_by_app, neighbors_sql.SCORES_BY_APP),
    (neighbors.knn_scaling_effect, neighbors_sql.SCALING_EFFECT),
    (neighbors.knn_k_sweep, neighbors_sql.VALIDATION_SCORES),
    (neighbors.best_k, neighbors_sql.BEST_K),
    (neighbors.knn_tuned_test_scores, neighbors_sql.TUNED_SCORES),
    (neighbors.knn_distance_weighted, neighbors_sql.DISTANCE_WEIGHTED_SCORES),
    (neighbors.knn_canberra, neighbors_sql.CANBERRA_SCORES),
    (neighbors.knn_manhattan, neighbors_sql.MANHATTAN_SCORES),
    (neighbors.knn_without_collinear, neighbors_sql.SCORES_WITHOUT_COLLINEAR),
    (sensors.upsert_sensor_flows, sensors_sql.LATEST_REPORTS),
]


@pytest.mark.parametrize(
    ("plan", "sql"), CASES, ids=[plan.__name__ for plan, _ in CASES]
)
def test_report_matches_reference_sql(results, data_dir, plan, sql):
    assert_tables_equal(results[plan].result(), run_sql(sql, data_dir))
