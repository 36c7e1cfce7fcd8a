"""Brute-force reference implementations of the reports for a data directory."""

import statistics
from collections import Counter
from fractions import Fraction
from functools import cache, cached_property
from itertools import product

import numpy as np
import pyarrow.parquet as pq

from flowlens.schema import FLOW_COLUMNS, MEASURE_COLUMNS
from tests import brute_force as slow

POSITIONS = (40, 86, 297, 135, 73)
ALPHA_MILLIS = range(0, 200, 2)
ALPHAS = [Fraction(milli, 1000) for milli in ALPHA_MILLIS]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def build_node_rows(tree: slow.Tree, label: str) -> list[tuple]:
    return [
        (path, len(path) - 1, node.feature, node.threshold, node.counts.total())
        + (
            node.counts[1 if label == "malware" else node.prediction],
            node.gini,
            node.prediction,
        )
        for path, node in tree.items()
    ]


class TreeMetrics:
    """Expected decision tree metrics for one classification task."""

    def __init__(
        self, rows: list[dict], id_column: str, features: tuple[str, ...], label: str
    ):
        self.rows = rows
        self.id_column = id_column
        self.features = features
        self.label = label
        self.train, self.test = slow.split_holdout(rows, id_column)
        self.parts = {"train": self.train, "test": self.test}

    @cached_property
    def tree(self) -> slow.Tree:
        return slow.grow(self.train, self.features, self.label)

    @cached_property
    def pruned(self) -> list[slow.Tree]:
        return slow.pruned(self.tree, ALPHAS)

    def accuracies(self, tree: slow.Tree) -> list[float]:
        return [
            slow.tree_accuracy(tree, rows, self.label) for rows in self.parts.values()
        ]

    def outcomes(self, rows: list[dict]) -> list[tuple]:
        return [(row[self.label], slow.predict(self.tree, row)) for row in rows]

    def predictions(self) -> list[tuple]:
        return [
            (
                r["flow_id"],
                name,
                r[self.label],
                slow.find_leaf(self.tree, r),
                slow.predict(self.tree, r),
            )
            for name, rows in self.parts.items()
            for r in rows
        ]

    def ranked_features(self) -> list[tuple]:
        n = len(self.train)
        splits = slow.rank_feature_splits(self.train, self.features, self.label)
        return [
            (
                self.features[feature_idx],
                threshold,
                impurity / n,
                n_left,
                n - n_left,
                rank,
            )
            for rank, (impurity, feature_idx, threshold, n_left) in enumerate(splits, 1)
        ]

    def root_stability(self) -> list[tuple]:
        roots = []
        for seed in range(20):
            train, _ = slow.split_holdout(self.rows, self.id_column, seed)
            splits = slow.rank_feature_splits(train, self.features, self.label)
            impurity, feature_idx, threshold, _ = splits[0]
            roots.append(
                (seed, self.features[feature_idx], threshold, impurity / len(train))
            )
        return [(*root, sum(other[1] == root[1] for other in roots)) for root in roots]

    def repeated_holdout(self) -> list[tuple]:
        runs = []
        for seed in range(20):
            train, test = slow.split_holdout(self.rows, self.id_column, seed)
            n_correct = slow.count_correct(
                slow.grow(train, self.features, self.label), test, self.label
            )
            runs.append((seed, len(train), len(test), n_correct, n_correct / len(test)))
        scores = [run[-1] for run in runs]
        summary = (
            statistics.mean(scores),
            statistics.pstdev(scores),
            min(scores),
            max(scores),
        )
        return [run + summary for run in runs]

    def depth_sweep(self) -> list[tuple]:
        rows = []
        for depth in range(13):
            tree = slow.collapse_nodes(
                self.tree, {p for p in self.tree if depth and len(p) == depth + 1}
            )
            n_correct = slow.count_correct(tree, self.test, self.label)
            rows.append(
                (
                    depth,
                    slow.count_leaves(tree),
                    len(self.test),
                    n_correct,
                    n_correct / len(self.test),
                )
            )
        return rows

    def pruning_sweep(self) -> list[tuple]:
        trees = zip(ALPHA_MILLIS, self.pruned, strict=True)
        return [
            (alpha_milli, slow.count_leaves(tree), *self.accuracies(tree))
            for alpha_milli, tree in trees
        ]

    def spot_check(self) -> list[tuple]:
        samples = [
            (n, p, self.rows[p])
            for n, p in enumerate(POSITIONS, 1)
            if p < len(self.rows)
        ]
        score = slow.tree_accuracy(self.tree, [row for *_, row in samples], self.label)
        return [
            (self.label, ordinal, position, row[self.id_column])
            + ("test" if row in self.test else "train",)
            + (str(row[self.label]), str(slow.predict(self.tree, row)), score)
            for ordinal, position, row in samples
        ]

    def importances(self) -> list[tuple]:
        tree = self.tree
        gains = Counter()
        depths = {feature: [] for feature in self.features}
        for path, node in tree.items():
            if node.feature:
                gains[node.feature] += node.impurity - sum(
                    tree[path + s].impurity for s in "LR"
                )
                depths[node.feature].append(len(path) - 1)
        return [
            (
                self.label,
                name,
                len(split_depths),
                min(split_depths, default=None),
                gains[name] / (gains.total() or 1),
            )
            for name, split_depths in depths.items()
        ]

    def cross_validation(
        self, depths=range(13), alpha_millis=ALPHA_MILLIS
    ) -> tuple[list[tuple], slow.Tree]:
        """Grid-search depth and alpha with 5-fold CV; return the report rows and the best tree."""
        alphas = [Fraction(milli, 1000) for milli in alpha_millis]
        n_correct = Counter()
        final_trees = {}
        for fold in range(6):
            train = [row for i, row in enumerate(self.train) if i % 5 != fold]
            full_tree = slow.grow(train, self.features, self.label)
            valid = self.train[fold::5] if fold < 5 else []
            for depth in depths:
                truncated = slow.collapse_nodes(
                    full_tree, {p for p in full_tree if depth and len(p) == depth + 1}
                )
                for alpha_milli, tree in zip(
                    alpha_millis, slow.pruned(truncated, alphas), strict=True
                ):
                    n_correct[depth, alpha_milli] += slow.count_correct(
                        tree, valid, self.label
                    )
                    final_trees[depth, alpha_milli] = tree
        best = min(
            final_trees,
            key=lambda p: (
                -n_correct[p],
                slow.count_leaves(final_trees[p]),
                -p[1],
                p[0],
            ),
        )
        test_accuracy = slow.tree_accuracy(final_trees[best], self.test, self.label)
        report = [
            (
                *params,
                n_correct[params],
                n_correct[params] / len(self.train),
                slow.count_leaves(tree),
            )
            + (params == best, test_accuracy if params == best else None)
            for params, tree in final_trees.items()
        ]
        return report, final_trees[best]

    def study_report(self) -> list[tuple]:
        runs = self.repeated_holdout()
        spot_checks = self.spot_check()
        return [
            *(("holdout", run[0], "test_accuracy", run[4]) for run in runs),
            *(
                ("summary", 0, *pair)
                for pair in zip(("mean", "std", "min", "max"), runs[0][5:])
            ),
            ("spot_check", 0, "accuracy", spot_checks[0][-1] if spot_checks else None),
            *(
                ("depth", row[0], "test_accuracy", row[-1])
                for row in self.depth_sweep()
            ),
            *(
                ("pruning", row[0], "train_accuracy", row[2])
                for row in self.pruning_sweep()
            ),
            *(
                ("pruning", row[0], "test_accuracy", row[3])
                for row in self.pruning_sweep()
            ),
        ]


def find_neighbor_labels(
    queries: list[dict], train: list[dict], id_column: str, k: int
) -> list[list[int]]:
    scaled = (
        slow.min_max_scale(train, rows, FLOW_COLUMNS) for rows in (queries, train)
    )
    neighbor_lists = slow.nearest(*scaled, id_column, FLOW_COLUMNS, k)
    return [[row["malware"] for _, row in neighbors] for neighbors in neighbor_lists]


def majority_vote(labels: list[int]) -> int:
    return int(2 * sum(labels) > len(labels))


def neighbor_study_report(rows: list[dict]) -> list[tuple]:
    def compute_metrics(
        queries: list[dict], labels: list[list[int]], k: int
    ) -> list[tuple]:
        outcomes = [
            (row["malware"], majority_vote(votes[:k]))
            for row, votes in zip(queries, labels)
        ]
        names = ("tn", "fp", "fn", "tp", "accuracy", "recall", "precision")
        return list(zip(names, slow.binary_scores(outcomes), strict=True))

    train, test = slow.split_stratified(rows, "row_id")
    report = [
        ("test", 5, *m)
        for m in compute_metrics(
            test, find_neighbor_labels(test, train, "row_id", 5), 5
        )
    ]
    train, valid, _ = slow.split_three_way(rows, "row_id")
    labels = find_neighbor_labels(valid, train, "row_id", 51)
    return report + [
        ("valid", k, *m)
        for k in range(1, 52, 2)
        for m in compute_metrics(valid, labels, k)[4:]
    ]


def boundary_report(
    rows: list[dict], axes: tuple[str, str], k_values: list[int]
) -> list[tuple]:
    train, test = slow.split_stratified(rows, "row_id")
    coords = [-0.5 + step * 0.01 for step in range(200)]
    queries = [dict(zip(axes, point)) for point in product(coords, coords)]
    queries += slow.min_max_scale(train, test, axes)
    neighbor_lists = slow.nearest(
        queries, slow.min_max_scale(train, train, axes), "row_id", axes, max(k_values)
    )
    labels = np.array(
        [[row["malware"] for _, row in neighbors] for neighbors in neighbor_lists]
    )
    report = []
    for k in k_values:
        grid_preds, test_preds = np.split(labels[:, :k].mean(axis=1) > 0.5, [200 * 200])
        n_boundary_pairs = sum(
            np.diff(grid_preds.reshape(200, 200), axis=axis).sum() for axis in (0, 1)
        )
        accuracy = np.mean(test_preds == [row["malware"] for row in test])
        report.append(
            (k, len(train), len(test), grid_preds.sum(), n_boundary_pairs, accuracy)
        )
    return report


class ExpectedReports:
    """Each public method returns the expected rows for the report of the same name."""

    def __init__(self, data_dir: str):
        flows = read_rows(data_dir, "flows")
        self.tcp = slow.build_feature_rows(flows, "_TCP.csv", FLOW_COLUMNS)
        self.malware = TreeMetrics(
            slow.build_feature_rows(flows, ".csv", MEASURE_COLUMNS),
            "flow_id",
            MEASURE_COLUMNS,
            "malware",
        )
        self.app = TreeMetrics(self.tcp, "flow_id", FLOW_COLUMNS, "app")
        self.reports = list(
            {r["report_id"]: r for r in read_rows(data_dir, "sensor_flows")}.values()
        )
        reviews = slow.get_latest_records(
            read_rows(data_dir, "flow_reviews"), "reviewed_at", "review_id"
        )
        self.reviewed = [
            row | {"malware": int(reviews[conversation_id]["verdict"] != 0)}
            for conversation_id, report in slow.get_latest_records(
                self.reports, "seen_at", "report_id"
            ).items()
            if conversation_id in reviews
            and (row := slow.to_numeric_row(report, MEASURE_COLUMNS))
        ]

    def malware_tree_fit(self):
        return build_node_rows(self.malware.tree, "malware")

    def app_tree_fit(self):
        return build_node_rows(self.app.tree, "app")

    def tree_fit_pruned(self):
        return build_node_rows(self.malware.pruned[1], "malware")

    def app_tree_fit_pruned(self):
        return build_node_rows(self.app.pruned[1], "app")

    def malware_tree_nodes(self):
        return build_node_rows(
            slow.grow(self.malware.rows, MEASURE_COLUMNS, "malware", 2), "malware"
        )

    def app_tree_nodes(self):
        tree = slow.grow(self.tcp, FLOW_COLUMNS, "app", 3)
        rows = build_node_rows(tree, "app")
        return [
            (*row[:5], *row[6:], *count)
            for row in rows
            for count in tree[row[0]].counts.items()
        ]

    def malware_tree_predict(self):
        return self.malware.predictions()

    def app_tree_predict(self):
        return self.app.predictions()

    def malware_tree_scores(self):
        splits = self.malware.parts.items()
        return [
            (name, *slow.binary_scores(self.malware.outcomes(rows)))
            for name, rows in splits
        ]

    def app_tree_scores(self):
        n_correct = {
            name: slow.count_correct(self.app.tree, rows, "app")
            for name, rows in self.app.parts.items()
        }
        return [
            (name, len(rows), n_correct[name], n_correct[name] / len(rows))
            for name, rows in self.app.parts.items()
        ]

    def app_confusion_matrix(self):
        counts = Counter(self.app.outcomes(self.app.test))
        return [
            (*cell, counts[cell])
            for cell in product(self.app.tree["T"].counts, repeat=2)
        ]

    def app_class_scores(self):
        rows = []
        outcomes = self.app.outcomes(self.app.test)
        for app in {row["app"] for row in self.tcp}:
            _, fp, fn, tp, _, *recall_precision = slow.binary_scores(
                [(actual == app, predicted == app) for actual, predicted in outcomes]
            )
            rows.append(
                (app, self.app.tree["T"].counts[app], tp, fp, fn, *recall_precision)
            )
        return rows

    def root_feature(self):
        return self.malware.ranked_features()

    def app_root_feature(self):
        return self.app.ranked_features()

    def malware_root_stability(self):
        return self.malware.root_stability()

    def app_root_stability(self):
        return self.app.root_stability()

    def malware_repeated_holdout(self):
        return self.malware.repeated_holdout()

    def app_repeated_holdout(self):
        return self.app.repeated_holdout()

    def malware_depth_sweep(self):
        return self.malware.depth_sweep()

    def app_depth_sweep(self):
        return self.app.depth_sweep()

    def malware_pruning_sweep(self):
        return self.malware.pruning_sweep()

    def app_pruning_sweep(self):
        return self.app.pruning_sweep()

    def pruning_path(self):
        task, rows = self.malware, []
        for step, (alpha, tree) in enumerate(
            [(0, task.tree), *slow.iter_pruning_path(task.tree)]
        ):
            leaves = [node for node in tree.values() if not node.feature]
            cost = sum(leaf.impurity for leaf in leaves) / len(task.train)
            rows.append(
                (step, alpha, slow.count_leaves(tree), cost, *task.accuracies(tree))
            )
        return rows

    def tree_tuned_test_scores(self):
        train, valid, test = slow.split_three_way(self.tcp, "flow_id")
        rows = []
        for label in ("malware", "app"):
            trees = dict(
                zip(
                    ALPHA_MILLIS,
                    slow.pruned(slow.grow(train, FLOW_COLUMNS, label), ALPHAS),
                )
            )
            score, alpha_milli = max(
                (slow.tree_accuracy(t, valid, label), m) for m, t in trees.items()
            )
            best = trees[alpha_milli]
            rows.append(
                (
                    label,
                    alpha_milli,
                    slow.count_leaves(best),
                    score,
                    slow.tree_accuracy(best, test, label),
                )
            )
        return rows

    def spot_check(self):
        return self.malware.spot_check() + self.app.spot_check()

    def feature_importance(self):
        return self.malware.importances() + self.app.importances()

    def prediction_stability(self):
        rows = self.malware.rows
        votes = Counter()
        n_tested = Counter()
        n_errors = Counter()
        for seed in range(20):
            train, test = slow.split_holdout(rows, "flow_id", seed)
            tree = slow.grow(train, MEASURE_COLUMNS, "malware")
            votes.update(row["flow_id"] for row in rows if slow.predict(tree, row))
            n_tested.update(row["flow_id"] for row in test)
            n_errors.update(
                r["flow_id"] for r in test if slow.predict(tree, r) != r["malware"]
            )
        return [
            (
                n,
                label,
                votes[n],
                n_tested[n],
                n_errors[n],
                n_errors[n] / n_tested[n] if n_tested[n] else None,
            )
            for n, label in ((row["flow_id"], row["malware"]) for row in rows)
        ]

    def unseen_malware_recall(self):
        task, rows = self.malware, []
        for app in {row["app"] for row in task.test if row["malware"]}:
            train = [
                row for row in task.train if (row["app"], row["malware"]) != (app, 1)
            ]
            test = [
                row for row in task.test if (row["app"], row["malware"]) == (app, 1)
            ]
            trees = slow.grow(train, MEASURE_COLUMNS, "malware"), task.tree
            true_positives = [
                slow.count_correct(tree, test, "malware") for tree in trees
            ]
            rows.append(
                (
                    app,
                    len(train),
                    len(test),
                    *true_positives,
                    *(n / len(test) for n in true_positives),
                )
            )
        return rows

    def tree_decision_grid(self):
        train, mesh = self._plane()
        tree = slow.grow(train, FLOW_COLUMNS[:2], "malware")
        return [(*point.values(), slow.predict(tree, point)) for point in mesh]

    def knn_decision_grid(self):
        train, mesh = self._plane()
        neighbor_lists = slow.nearest(mesh, train, "flow_id", FLOW_COLUMNS[:2], 1)
        return [
            (*point.values(), row["malware"])
            for point, [(_, row)] in zip(mesh, neighbor_lists)
        ]

    def tree_versus_knn(self):
        train, test = slow.split_stratified(self.tcp, "flow_id")
        tree = slow.grow(train, FLOW_COLUMNS, "malware")
        labels = find_neighbor_labels(test, train, "flow_id", 5)
        counts = Counter(
            (r["malware"], slow.predict(tree, r), majority_vote(votes))
            for r, votes in zip(test, labels)
        )
        return [(*cell, counts[cell]) for cell in product((0, 1), repeat=3)]

    def score_sensor_flows(self):
        def predict_label(task: TreeMetrics, report: dict):
            row = slow.to_numeric_row(report, task.features)
            return slow.predict(task.tree, row) if row else None

        return [
            (r["report_id"], r["conversation_id"], predict_label(self.malware, r))
            + (predict_label(self.app, r) if r["protocol"] == "TCP" else None,)
            for r in self.reports
        ]

    def retrain_with_reviews(self):
        reviewed_train, reviewed_test = slow.split_holdout(
            self.reviewed, "conversation_id"
        )
        trees = {
            "before": self.malware.tree,
            "after": slow.grow(
                self.malware.train + reviewed_train, MEASURE_COLUMNS, "malware"
            ),
        }
        test_sets = {"archive": self.malware.test, "reviewed": reviewed_test}
        return [
            (model, name, tree["T"].counts.total(), len(rows))
            + (
                slow.count_correct(tree, rows, "malware"),
                slow.tree_accuracy(tree, rows, "malware"),
            )
            for (model, tree), (name, rows) in product(trees.items(), test_sets.items())
        ]

    def _plane(self) -> tuple[list[dict], list[dict]]:
        train, _ = slow.split_stratified(self.tcp, "flow_id")
        mesh = [
            {"i": i, "j": j, "address_a": -0.5 + i * 0.01, "port_a": -0.5 + j * 0.01}
            for i, j in product(range(200), repeat=2)
        ]
        return slow.min_max_scale(train, train, FLOW_COLUMNS[:2]), mesh


get_expected_reports = cache(ExpectedReports)
