"""Tests for streaming jobs with out-of-order input and restarts before and after a commit."""

import random
import time
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowlens import cli
from flowlens.plans.trees import fit_live_tree
from flowlens.schema import FLOW_COLUMNS, MEASURE_COLUMNS, REPORT_SCHEMA, REVIEW_SCHEMA
from flowlens.streaming import ingest, monitoring, scoring
from flowlens.streaming.common import StreamOptions
from tests import brute_force as slow
from tests import made_up
from tests.expected import get_expected_reports, majority_vote, find_neighbor_labels
from tests.support import assert_rows_equal, stopping_at_commit


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return get_expected_reports(awkward_dir)


@pytest.fixture(scope="module")
def models(spark, awkward_dir, tmp_path_factory):
    models_dir = tmp_path_factory.mktemp("models")
    fit_live_tree(spark, awkward_dir).save(f"{models_dir}/malware")
    return models_dir


def run_with_restarts(write_batch, *command):
    argv = list(map(str, command))
    write_batch(0)
    cli.main(argv)
    write_batch(1)
    with stopping_at_commit(1):
        cli.main(argv)
    with stopping_at_commit(1, after=True):
        cli.main(argv)
    write_batch(2)
    cli.main(argv)


@pytest.fixture
def deliver(spark, tmp_path):
    tables = {
        "reports": (made_up.reports(), REPORT_SCHEMA),
        "reviews": (made_up.make_reviews(), REVIEW_SCHEMA),
    }
    for rows, _ in tables.values():
        random.Random(0).shuffle(rows)

    def write_batch(batch_id):
        for name, (rows, schema) in tables.items():
            made_up.write_parquet(
                tmp_path / name / f"{batch_id}.parquet", rows[batch_id::3], schema
            )

    return write_batch


def expected_prediction(expected, report):
    tree = expected.malware.pruned[1]
    row = slow.to_numeric_row(report, MEASURE_COLUMNS)
    return (slow.find_leaf(tree, row), slow.predict(tree, row)) if row else (None, None)


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    files = made_up.make_csv_files(made_up.make_archive(200))
    files |= dict.fromkeys(
        ["Benign/at 10:30.csv", "_inbox/[a]*.csv"], files["Misc/x_TCP.csv"]
    )

    def write_csv_batch(batch_id):
        for path in sorted(files)[batch_id::3]:
            made_up.write_csv(tmp_path / "csv", path, files[path])

    run_with_restarts(write_csv_batch, "watch-csv", tmp_path / "csv", tmp_path / "out")
    parsed_rows = [
        row | slow.path_labels(path) | {"source_file": path}
        for path, lines in files.items()
        if slow.path_matches(path, ".csv")
        for row in slow.parse_file(made_up.HEADER, lines)
    ]
    store = ingest.open_ingested_store(spark, f"{tmp_path}/out")
    flows_df = store.flows().drop("loaded_in_run")
    candidate_rows = (r for r in parsed_rows if r["row_no"] > 1)
    assert_rows_equal(
        flows_df,
        [
            tuple(map(row.get, flows_df.columns))
            for row in candidate_rows
            if not row["reason"]
        ],
    )
    assert (
        store.quarantine().count()
        == sum(bool(row["reason"]) for row in parsed_rows)
        > 0
    )


def test_running_stream_ingests_paths_that_spark_ignores(spark, tmp_path):
    input_dir = tmp_path / "csv"
    output_dir = f"{tmp_path}/out"
    line = made_up.format_csv_line(made_up.make_archive()[0])
    paths = ["Benign/_b.csv", "_in/c.csv", "Benign/at 10:30.csv", "Benign/d.csv"]

    def read_ingested_paths():
        return (
            ingest.open_ingested_store(spark, output_dir).flows().select("source_file")
        )

    input_dir.mkdir()
    query = ingest.ingest_folder(
        spark, str(input_dir), output_dir, StreamOptions("300 milliseconds")
    )
    try:
        for n_written, path in enumerate(paths, 1):
            made_up.write_csv(tmp_path, "whole", [line] * 2)
            (input_dir / path).parent.mkdir(exist_ok=True)
            (tmp_path / "whole").rename(input_dir / path)
            deadline = time.monotonic() + 120
            while read_ingested_paths().count() < n_written:
                assert not query.awaitTermination(0.3) and time.monotonic() < deadline
    finally:
        query.stop()
    ingest.ingest_folder(spark, str(input_dir), output_dir).awaitTermination()
    assert_rows_equal(read_ingested_paths(), zip(paths))


def test_daily_profile(spark, tmp_path, deliver, expected):
    run_with_restarts(deliver, "watch-profile", tmp_path / "reports", tmp_path / "out")
    daily_values = {}
    for report, column in product(expected.reports, MEASURE_COLUMNS):
        if report["seen_at"] and slow.to_numeric_row(report, [column]):
            daily_values.setdefault((report["seen_at"].date(), column), []).append(
                report[column]
            )
    rows = [
        (*key, len(v), np.mean(v), np.std(v, ddof=1) if v[1:] else None, min(v), max(v))
        for key, v in daily_values.items()
    ]
    assert_rows_equal(
        monitoring.daily_profile_table(spark, f"{tmp_path}/out").read(), rows
    )


def test_tree_predictions(spark, tmp_path, deliver, expected, models):
    run_with_restarts(
        deliver, "watch-tree", tmp_path / "reports", models, tmp_path / "out"
    )
    rows = [
        (r["report_id"], r["conversation_id"], *expected_prediction(expected, r))
        for r in expected.reports
    ]
    assert_rows_equal(
        scoring.tree_predictions_table(spark, f"{tmp_path}/out").read(), rows
    )


def test_neighbor_predictions(spark, tmp_path, deliver, expected, awkward_dir):
    run_with_restarts(
        deliver, "watch-neighbors", tmp_path / "reports", awkward_dir, tmp_path / "out"
    )
    train_rows, _ = slow.split_stratified(expected.tcp, "flow_id")
    rows = []
    for report in (
        report for report in expected.reports if report["protocol"] == "TCP"
    ):
        prediction = None, None
        if numeric_row := slow.to_numeric_row(report, FLOW_COLUMNS):
            (labels,) = find_neighbor_labels([numeric_row], train_rows, "flow_id", 5)
            prediction = np.mean(labels), majority_vote(labels)
        rows.append((report["report_id"], report["conversation_id"], *prediction))
    assert_rows_equal(
        scoring.neighbor_predictions_table(spark, f"{tmp_path}/out").read(), rows
    )


def test_hourly_counts(spark, tmp_path, deliver, expected, models):
    run_with_restarts(
        deliver, "watch-counts", tmp_path / "reports", models, tmp_path / "out"
    )
    hourly_counts = {}
    for report in (report for report in expected.reports if report["seen_at"]):
        key = report["sensor"], report["seen_at"].replace(minute=0)
        hourly_counts.setdefault(key, Counter())[
            expected_prediction(expected, report)[1]
        ] += 1
    rows = [
        (*key, counts[0], counts[1], counts[None])
        for key, counts in hourly_counts.items()
    ]
    assert_rows_equal(
        monitoring.hourly_class_counts_table(spark, f"{tmp_path}/out").read(), rows
    )


def test_confusion_matrix(spark, tmp_path, deliver, expected, models):
    input_dirs = tmp_path / "reports", tmp_path / "reviews"
    run_with_restarts(deliver, "watch-confusion", *input_dirs, models, tmp_path / "out")
    counts = Counter(
        (row["malware"], expected_prediction(expected, row)[1])
        for row in expected.reviewed
    )
    expected_cells = [(*cell, counts[cell]) for cell in product((0, 1), repeat=2)]
    assert_rows_equal(
        monitoring.live_confusion_matrix(spark, f"{tmp_path}/out"), expected_cells
    )


def test_small_late_batch_rewrites_only_a_fraction_of_confusion_state(
    spark, tmp_path, models
):
    report = made_up.reports()[1]
    review = made_up.make_reviews()[0]
    reports = [
        report | {"report_id": i, "conversation_id": 37 * i} for i in range(30_000)
    ]
    made_up.write_parquet(tmp_path / "reports/0.parquet", reports, REPORT_SCHEMA)
    input_dirs = [
        str(path) for path in (tmp_path / "reports", tmp_path / "reviews", models)
    ]
    for batch_id in (0, 1):
        late_reviews = [
            review | {"conversation_id": 37 * (i + batch_id)} for i in (5, 20_500)
        ]
        made_up.write_parquet(
            tmp_path / f"reviews/{batch_id}.parquet", late_reviews, REVIEW_SCHEMA
        )
        cli.main(["watch-confusion", *input_dirs, f"{tmp_path}/out"])
    batch_dirs = sorted(tmp_path.glob("out/conversations/0*/rows"))
    n_initial, n_rewritten = (
        pq.read_table(batch_dir).num_rows for batch_dir in batch_dirs
    )
    assert n_initial == len(reports) and n_rewritten < 0.15 * n_initial
