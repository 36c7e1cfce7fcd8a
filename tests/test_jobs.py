"""End-to-end job tests covering the CLI and recovery from interrupted runs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from flowlens import cli
from flowlens.jobs.conversations import open_conversation_table, merge_daily_reports
from flowlens.jobs.flow_store import FlowStore
from flowlens.operators.trees.model import TreeModel
from flowlens.plans.datasets import load_profiling_rows
from flowlens.runtime import create_local_dataframe
from flowlens.schema import FLOW_COLUMNS, REPORT_SCHEMA
from flowlens.settings import (
    APP_TASK,
    EXPLANATORY_TREE_DEPTH,
    MALWARE_TASK,
    TCP_MALWARE_TASK,
)
from flowlens.sources import stored
from tests import brute_force as slow
from tests import made_up
from tests.expected import (
    TreeMetrics,
    boundary_report,
    get_expected_reports,
    majority_vote,
    find_neighbor_labels,
    neighbor_study_report,
    build_node_rows,
)
from tests.made_up import HEADER, format_csv_line, write_csv
from tests.support import assert_rows_equal, stopping_at_commit, to_tuples

FLOW = made_up.make_flow(random.Random(1))
CSV_FILES = made_up.make_csv_files(made_up.make_archive())


@pytest.fixture(scope="module")
def csv_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("csv")
    for path, lines in CSV_FILES.items():
        write_csv(root, path, lines)
    return str(root)


def expected_loaded_rows(task):
    lines = [
        line | slow.path_labels(path) | {"source_file": path}
        for path in sorted(CSV_FILES)
        if slow.path_matches(path, task.feature_set.files.suffix)
        for line in slow.parse_file(HEADER, CSV_FILES[path])
    ]
    numeric_rows = [
        slow.to_numeric_row(r, task.features)
        for r in lines
        if r["row_no"] > 1 and not r["reason"]
    ]
    return [
        row | {"row_id": n} for n, row in enumerate(filter(None, numeric_rows))
    ], len(lines)


def read_tables(spark, output_dir):
    return {
        p.name: spark.read.parquet(str(p))
        for p in output_dir.iterdir()
        if p.name != "tree"
    }


def assert_overview(outputs, task):
    rows, n_lines = expected_loaded_rows(task)
    assert_rows_equal(
        outputs["flows"],
        [tuple(map(row.get, outputs["flows"].columns)) for row in rows],
    )
    assert (
        sum(outputs[name].count() for name in ("flows", "unusable", "quarantine"))
        == n_lines
    )
    assert to_tuples(outputs["shape"]) == [(len(rows), len(task.features) + 1)]
    assert to_tuples(outputs["files"].groupBy().sum("n_rows", "n_kept")) == [
        (n_lines, len(rows))
    ]
    head_tail = [r | {"side": "head"} for r in rows[:5]] + [
        r | {"side": "tail"} for r in rows[-5:]
    ]
    columns = outputs["head_tail"].columns
    assert_rows_equal(
        outputs["head_tail"], [tuple(map(row.get, columns)) for row in head_tail]
    )


def assert_class_counts(df, rows, label):
    counts = Counter(row[label] for row in rows)
    assert_rows_equal(df, [(str(name), n, n / len(rows)) for name, n in counts.items()])


def assert_splits_and_scaling(outputs, rows, features):
    train, test = slow.split_stratified(rows, "row_id")
    names = [("80/20", "train"), ("80/20", "test")]
    names += [("70/15/15", name) for name in ("train", "valid", "test")]
    splits = zip(
        names, [train, test, *slow.split_three_way(rows, "row_id")], strict=True
    )
    sizes = [
        (*name, len(split), sum(r["malware"] for r in split), 14)
        for name, split in splits
    ]
    assert_rows_equal(outputs["split_sizes"], sizes)
    ranks = defaultdict(lambda: [None, None])
    variants = (test, train), [
        slow.min_max_scale(train, split, features) for split in (test, train)
    ]
    for column, variant in enumerate(variants):
        for query, nearest in zip(
            test, slow.nearest(*variant, "row_id", features, 5), strict=True
        ):
            for rank, (_, row) in enumerate(nearest, 1):
                ranks[query["row_id"], row["row_id"]][column] = rank
    assert_rows_equal(
        outputs["scaling_effect"],
        [(*pair, *pair_ranks) for pair, pair_ranks in ranks.items()],
    )


@pytest.mark.parametrize("task", [MALWARE_TASK, APP_TASK], ids=lambda task: task.name)
def test_tree_study(spark, csv_root, tmp_path, task):
    cli_args = ["--depths", "2", "0", "--alphas", "0", "10"] if task is APP_TASK else []
    cli.main(["tree-study", task.name, csv_root, str(tmp_path), *cli_args])
    outputs, (rows, _) = read_tables(spark, tmp_path), expected_loaded_rows(task)
    metrics = TreeMetrics(rows, "row_id", task.features, task.label)
    param_grid = {"depth": (2, 0), "pruning": (0, 10)} if cli_args else {}
    report = [
        row
        for row in metrics.study_report()
        if row[1] in param_grid.get(row[0], [row[1]])
    ]
    assert_rows_equal(outputs["report"], report)
    assert_overview(outputs, task)
    assert_class_counts(outputs["class_counts"], rows, task.label)
    file_counts = Counter(
        label for label, _ in {(r[task.label], r["source_file"]) for r in rows}
    )
    assert_rows_equal(
        outputs["classes"],
        [(c, n, file_counts[c]) for n, c in enumerate(sorted(file_counts))],
    )
    roots = [(*root[:3], len(metrics.train)) for root in metrics.root_stability()]
    assert_rows_equal(outputs["root_features"], roots)
    label_exprs = f"string({task.label})", "string(prediction)"
    spot_check_df = outputs["spot_check"].selectExpr(
        "ordinal", "row_id", "split", *label_exprs, "accuracy"
    )
    assert_rows_equal(
        spot_check_df, [(row[1], *row[3:]) for row in metrics.spot_check()]
    )
    tree = slow.grow(
        rows, task.features, task.label, EXPLANATORY_TREE_DEPTH[task.label]
    )
    nodes = [(*row[:5], *row[6:]) for row in build_node_rows(tree, task.label)]
    assert_rows_equal(outputs["explaining_tree"].drop("class_counts"), nodes)


def test_neighbor_study(spark, csv_root, tmp_path):
    cli_args = ["--features", "duration", "port_a", "--k", "3"]
    cli.main(["neighbor-study", csv_root, str(tmp_path), *cli_args])
    outputs, (rows, _) = read_tables(spark, tmp_path), expected_loaded_rows(
        TCP_MALWARE_TASK
    )
    assert_rows_equal(outputs["report"], neighbor_study_report(rows))
    assert_overview(outputs, TCP_MALWARE_TASK)
    assert_class_counts(outputs["class_counts"], rows, "malware")
    assert_splits_and_scaling(outputs, rows, ["port_a", "duration"])

    train, test = slow.split_stratified(rows, "row_id")
    neighbor_labels = list(
        zip(test, find_neighbor_labels(test, train, "row_id", 5), strict=True)
    )
    predictions = [
        (row["row_id"], row["malware"], majority_vote(labels))
        for row, labels in neighbor_labels
    ]
    assert_rows_equal(outputs["predictions"], predictions)
    probabilities = [
        (r["row_id"], c, v.count(c), v.count(c) / 5)
        for r, v in neighbor_labels
        for c in (0, 1)
    ]
    assert_rows_equal(outputs["probabilities"], probabilities)
    ((*_, n_flagged, _, _),) = boundary_report(rows, FLOW_COLUMNS[:2], [3])
    grid = outputs["decision_grid"].selectExpr("count(*)", "sum(prediction)")
    assert to_tuples(grid) == [(40_000, n_flagged)]

    pdf = pd.DataFrame(rows)[[*FLOW_COLUMNS, "malware"]]
    assert_rows_equal(
        outputs["feature_summaries"], [(c, *pdf[c].describe()) for c in FLOW_COLUMNS]
    )
    bins = [
        (c, *pair)
        for c in FLOW_COLUMNS
        for pair in enumerate(np.histogram(pdf[c], 15)[0])
    ]
    assert_rows_equal(outputs["histograms"].select("feature", "bin", "n_values"), bins)
    correlations = pdf.corr().stack(future_stack=True).replace({np.nan: None}).items()
    assert_rows_equal(
        outputs["correlations"], [(*pair, len(rows), r) for pair, r in correlations]
    )


def test_boundary_study(spark, csv_root, tmp_path):
    features = "duration", "port_a"
    cli.main(
        [
            "boundary-study",
            csv_root,
            str(tmp_path),
            "--features",
            *features,
            "--ks",
            "4",
            "1",
        ]
    )
    outputs, (rows, _) = read_tables(spark, tmp_path), expected_loaded_rows(
        TCP_MALWARE_TASK
    )
    assert_rows_equal(outputs["report"], boundary_report(rows, features, [1, 4]))
    assert_overview(outputs, TCP_MALWARE_TASK)
    assert_splits_and_scaling(outputs, rows, features)
    assert (
        outputs["decision_grid"].select("k", "i", "j").distinct().count() == 2 * 40_000
    )


def test_cross_validation_saves_selected_tree(spark, csv_root, tmp_path):
    cli_args = ["--depths", "1", "4", "0", "--alphas", "0", "5", "30"]
    cli.main(["cross-validate", csv_root, str(tmp_path), *cli_args])
    outputs, (rows, _) = read_tables(spark, tmp_path), expected_loaded_rows(
        MALWARE_TASK
    )
    metrics = TreeMetrics(rows, "row_id", MALWARE_TASK.features, "malware")
    report, tree = metrics.cross_validation([1, 4, 0], [0, 5, 30])
    assert_rows_equal(outputs["report"], report)
    assert_rows_equal(outputs["settings"], [row[:2] for row in report if row[5]])
    saved_nodes = TreeModel.load(spark, f"{tmp_path}/tree").nodes.select(
        "node", "feature", "threshold"
    )
    assert_rows_equal(
        saved_nodes,
        [(path, node.feature, node.threshold) for path, node in tree.items()],
    )


def test_scoring_requires_only_saved_models(spark, awkward_dir, tmp_path):
    model_dir = f"{tmp_path}/models [1]"
    output_dir = f"{tmp_path}/out [1]"
    cli.main(["train", awkward_dir, model_dir])
    cli.main(["score", f"{awkward_dir}/sensor_flows.parquet", model_dir, output_dir])
    assert_rows_equal(
        pq.read_table(output_dir),
        get_expected_reports(awkward_dir).score_sensor_flows(),
    )


def test_report_command_writes_named_report(spark, awkward_dir, tmp_path):
    cli.main(["report", "root_feature", awkward_dir, str(tmp_path)])
    assert_rows_equal(
        read_tables(spark, tmp_path)["report"],
        get_expected_reports(awkward_dir).root_feature(),
    )


def test_drop_collinear_writes_reduced_flows_with_report(spark, awkward_dir, tmp_path):
    cli.main(["report", "drop_collinear", awkward_dir, str(tmp_path)])
    outputs = read_tables(spark, tmp_path)
    dropped = [name for name, is_kept, _ in to_tuples(outputs["report"]) if not is_kept]
    expected = load_profiling_rows(spark, awkward_dir).drop("malware", *dropped)
    assert dropped and outputs["flows"].columns == expected.columns
    assert_rows_equal(outputs["flows"], to_tuples(expected))


@pytest.mark.parametrize("label", ["malware", "app"])
def test_binned_predictions_match_saved_tree(spark, awkward_dir, tmp_path, label):
    cli.main(["report", f"{label}_tree_binned", awkward_dir, str(tmp_path)])
    tree = {
        node["node"]: slow.Node(
            dict(node["class_counts"]), node["feature"], node["threshold"]
        )
        for node in pq.read_table(tmp_path / "tree/nodes").to_pylist()
    }
    test = getattr(get_expected_reports(awkward_dir), label).test
    expected = [(row["flow_id"], row[label], slow.predict(tree, row)) for row in test]
    assert_rows_equal(read_tables(spark, tmp_path)["report"], expected)


@pytest.mark.usefixtures("spark")
def test_rejects_non_empty_output_directory(csv_root, tmp_path, capsys):
    (tmp_path / "earlier").touch()
    with pytest.raises(SystemExit):
        cli.main(["load", "app", csv_root, str(tmp_path)])
    assert "not empty" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_flow_store_loads_incrementally_and_recovers_from_failed_commit(
    spark, tmp_path
):
    root = tmp_path / "csv"
    store_path = str(tmp_path / "store [1]")

    def write_source_file(name, *ports):
        write_csv(root, name, [format_csv_line(FLOW, port_a=port) for port in ports])

    def read_flows():
        return (
            FlowStore(spark, store_path)
            .flows()
            .select("source_file", "port_a", "loaded_in_run")
        )

    write_source_file("a/kept.csv", "1", "2")
    write_source_file("a/changed.csv", "1", "bad", "3")
    write_source_file("a/emptied.csv", "1", "4")
    assert len(FlowStore(spark, store_path).load(str(root))) == 3
    initial_rows = [
        ("a/kept.csv", 2, 1),
        ("a/changed.csv", 3, 1),
        ("a/emptied.csv", 4, 1),
    ]
    assert_rows_equal(read_flows(), initial_rows)
    assert FlowStore(spark, store_path).quarantine().count() == 1

    write_source_file("a/changed.csv", "1", "5", "6")
    write_source_file("a/emptied.csv")
    write_source_file("a/new.csv", "1", "7")
    with stopping_at_commit(1):
        FlowStore(spark, store_path).load(str(root))
    assert_rows_equal(read_flows(), initial_rows)

    assert FlowStore(spark, store_path).load(str(root)) == [
        "a/changed.csv",
        "a/emptied.csv",
        "a/new.csv",
    ]
    assert FlowStore(spark, store_path).load(str(root)) == []
    assert_rows_equal(
        read_flows(),
        [
            initial_rows[0],
            ("a/changed.csv", 5, 2),
            ("a/changed.csv", 6, 2),
            ("a/new.csv", 7, 2),
        ],
    )
    assert FlowStore(spark, store_path).quarantine().count() == 0


def test_merge_is_resumable_idempotent_and_order_independent(spark, tmp_path):
    reports = made_up.reports()

    def merge(rows):
        reports_df = create_local_dataframe(
            spark, (row.values() for row in rows), REPORT_SCHEMA
        )
        return merge_daily_reports(reports_df, str(tmp_path))

    merge(reports[100:])
    with stopping_at_commit(3):
        merge(reports)
    merged_df = merge(reports)
    latest = slow.get_latest_records(reports, "seen_at", "report_id").values()
    assert merged_df.columns[-len(FLOW_COLUMNS) :] == list(FLOW_COLUMNS)
    assert_rows_equal(
        merged_df, [tuple(map(row.get, merged_df.columns)) for row in latest]
    )

    batches = stored.BatchFolder(spark, str(tmp_path)).batches
    merge(reports)
    assert stored.BatchFolder(spark, str(tmp_path)).batches == batches
    superseded = open_conversation_table(spark, str(tmp_path)).superseded_folders()
    assert superseded and not any(
        f"{folder}/" in file for folder in superseded for file in merged_df.inputFiles()
    )
