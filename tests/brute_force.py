"""Brute-force reference implementations of the library's logic, on plain Python rows."""

import csv
import hashlib
import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from fractions import Fraction

import numpy as np

from flowlens.schema import (
    ADDRESS_COLUMNS,
    FLOAT_COLUMNS,
    FLOW_COLUMNS,
    FLOW_FIELDS,
    INTEGER_COLUMNS,
)


def address_to_number(address: str | None) -> float | None:
    try:
        return float(int(ipaddress.ip_address(address))) if address else None
    except ValueError:
        return None


def path_labels(path: str) -> dict:
    app = path
    for affix in ("Malware/", "Benign/", "_TCP.csv", "_UDP.csv"):
        app = app.replace(affix, "")
    return {"malware": int(path.startswith("M")), "app": app}


def path_matches(path: str, suffix: str) -> bool:
    parts = path.split("/")
    return (
        len(parts) == 2
        and all(p and p[0] != "." for p in parts)
        and path.endswith(suffix)
    )


def to_numeric_row(row: dict, features: Sequence[str]) -> dict | None:
    """Return the row with its features cast to float, or None if any is missing or invalid."""
    values = {
        c: address_to_number(row[c]) if c in ADDRESS_COLUMNS else row[c]
        for c in features
    }
    if all(value is not None and math.isfinite(value) for value in values.values()):
        return row | {name: float(value) for name, value in values.items()}
    return None


def build_feature_rows(
    flows: list[dict], suffix: str, features: Sequence[str]
) -> list[dict]:
    """Return valid, labelled flows in file order, skipping the first flow of each file."""
    sorted_flows = sorted(
        flows, key=lambda f: (f["source_file"], f["row_no"], f["flow_id"])
    )
    remaining = [
        b
        for a, b in zip(sorted_flows, sorted_flows[1:])
        if a["source_file"] == b["source_file"]
    ]
    rows = [
        to_numeric_row(f, features)
        for f in remaining
        if path_matches(f["source_file"], suffix)
    ]
    return [row | path_labels(row["source_file"]) for row in rows if row]


def parse_file(header: str | None, lines: Sequence[str]) -> list[dict]:
    """Parse each non-blank line into `row_no`, `reason`, `bad_column`, `line_text` and its values."""
    columns = _cells((header or "").removeprefix("\ufeff").removesuffix("\r")) or []
    data_lines = [
        text for line in lines if (text := line.removesuffix("\r")).strip(" ")
    ]
    return [
        {"row_no": row_no, "reason": None, "bad_column": None, "line_text": text}
        | _parse_line(columns, text)
        for row_no, text in enumerate(data_lines, 1)
    ]


def has_all_columns(header: str | None) -> bool:
    return parse_file(header, ["x"])[0]["reason"] != "header"


def _cells(text: str) -> list[str] | None:
    cell_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    if not re.fullmatch(f"{cell_pattern}(?:,{cell_pattern})*", text):
        return None
    return [c.replace("\0", "\r") for c in next(csv.reader([text.replace("\r", "\0")]))]


def _parse_line(columns: list[str], text: str) -> dict:
    if any(field.header not in columns for field in FLOW_FIELDS):
        return {"reason": "header"}
    cells = _cells(text)
    if cells is None or len(cells) > len(columns):
        return {"reason": "shape"}
    cells += [""] * len(columns)
    raw = {field.name: cells[columns.index(field.header)] for field in FLOW_FIELDS}
    values = {
        name: None if raw[name] in ("", "N/A") else raw[name]
        for name in ADDRESS_COLUMNS
    }
    for name in INTEGER_COLUMNS:
        number = _parse_decimal(raw[name])
        if number is None or not -(2**63) <= number < 2**63 or number != int(number):
            return {"reason": "integer", "bad_column": name}
        values[name] = int(number)
    for name in FLOAT_COLUMNS:
        number = _parse_decimal(raw[name])
        if raw[name].strip(" ") not in ("", "N/A") and (
            number is None or math.isinf(number)
        ):
            return {"reason": "float", "bad_column": name}
        values[name] = None if number is None else float(number)
    return {name: values[name] for name in FLOW_COLUMNS}


def _parse_decimal(text: str) -> Decimal | None:
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_number else None


def shuffle_rows(rows: list[dict], id_column: str, seed: int) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: hashlib.md5(f"{seed}:{row[id_column]}".encode()).hexdigest(),
    )


def split_holdout(
    rows: list[dict], id_column: str, seed: int = 0
) -> tuple[list[dict], list[dict]]:
    n_train = len(rows) * 4 // 5
    shuffled = shuffle_rows(rows, id_column, seed)
    return shuffled[:n_train], shuffled[n_train:]


def split_stratified(
    rows: list[dict], id_column: str, label: str = "malware", test_fraction: float = 0.2
) -> tuple[list[dict], list[dict]]:
    n_train = len(rows) - math.ceil(test_fraction * len(rows))
    quotas = {
        c: Fraction(n * n_train, len(rows))
        for c, n in Counter(r[label] for r in rows).items()
    }
    train_slots = Counter({c: int(quota) for c, quota in quotas.items()})
    train_slots.update(
        sorted(quotas, key=lambda c: (-(quotas[c] % 1), c))[
            : n_train - train_slots.total()
        ]
    )
    train, test = [], []
    for row in shuffle_rows(rows, id_column, 42):
        train_slots[row[label]] -= 1
        (train if train_slots[row[label]] >= 0 else test).append(row)
    return train, test


def split_three_way(
    rows: list[dict], id_column: str, label: str = "malware"
) -> tuple[list[dict], ...]:
    train_val, test = split_stratified(rows, id_column, label, 0.15)
    return *split_stratified(train_val, id_column, label, 0.15 / 0.85), test


@dataclass(frozen=True)
class Node:
    counts: Counter
    feature: str | None = None
    threshold: float | None = None

    @property
    def prediction(self):
        return min(self.counts, key=lambda label: (-self.counts[label], label))

    @property
    def gini(self) -> Fraction:
        return 1 - Fraction(
            sum(n * n for n in self.counts.values()), self.counts.total() ** 2
        )

    @property
    def impurity(self) -> Fraction:
        return self.gini * self.counts.total()


Tree = dict[str, Node]


def rank_feature_splits(
    rows: list[dict], features: Sequence[str], label: str
) -> list[tuple]:
    """Return the best split of each non-constant feature, lowest impurity first.

    Each split is a tuple of `(impurity, feature index, threshold, n_left)`.
    """
    best_splits = []
    for feature_index, feature in enumerate(features):
        sorted_pairs = sorted((row[feature], row[label]) for row in rows)
        left = Counter()
        right = Counter(row[label] for row in rows)
        candidates = []
        for (value, row_label), (next_value, _) in zip(sorted_pairs, sorted_pairs[1:]):
            left[row_label] += 1
            right[row_label] -= 1
            if value < next_value:
                candidates.append(
                    (_split_impurity(left, right), value, next_value, left.total())
                )
        if candidates:
            impurity, value, next_value, n_left = min(candidates)
            midpoint = float((Fraction(value) + Fraction(next_value)) / 2)
            best_splits.append(
                (
                    impurity,
                    feature_index,
                    midpoint if midpoint < next_value else value,
                    n_left,
                )
            )
    return sorted(best_splits)


def _split_impurity(left: Counter, right: Counter) -> Fraction:
    """Return the sum of both children's `Node.impurity`, using a common denominator."""
    (m, a), (n, b) = (
        (side.total(), sum(c * c for c in side.values())) for side in (left, right)
    )
    return Fraction((m * m - a) * n + (n * n - b) * m, m * n)


def grow(
    rows: list[dict], features: Sequence[str], label: str, max_depth: int | None = None
) -> Tree:
    tree, stack = {}, [("T", rows)] if rows else []
    while stack:
        path, node_rows = stack.pop()
        node = tree[path] = Node(Counter(row[label] for row in node_rows))
        if len(node.counts) > 1 and len(path) - 1 != max_depth:
            for _, feature_index, threshold, _ in rank_feature_splits(
                node_rows, features, label
            )[:1]:
                tree[path] = Node(
                    node.counts, feature := features[feature_index], threshold
                )
                stack.append(
                    (
                        path + "L",
                        [row for row in node_rows if row[feature] <= threshold],
                    )
                )
                stack.append(
                    (path + "R", [row for row in node_rows if row[feature] > threshold])
                )
    return tree


def find_leaf(tree: Tree, row: dict) -> str:
    path = "T"
    while tree[path].feature:
        path += "L" if row[tree[path].feature] <= tree[path].threshold else "R"
    return path


def predict(tree: Tree, row: dict):
    return tree[find_leaf(tree, row)].prediction


def count_correct(tree: Tree, rows: list[dict], label: str) -> int:
    return sum(predict(tree, row) == row[label] for row in rows)


def tree_accuracy(tree: Tree, rows: list[dict], label: str) -> float:
    return count_correct(tree, rows, label) / len(rows) if rows else 0.0


def count_leaves(tree: Tree) -> int:
    return sum(node.feature is None for node in tree.values())


def collapse_nodes(tree: Tree, paths: set[str]) -> Tree:
    """Return a copy of the tree with the nodes at `paths` collapsed into leaves."""
    return {
        path: replace(node, feature=None, threshold=None) if path in paths else node
        for path, node in tree.items()
        if not any(path[:end] in paths for end in range(1, len(path)))
    }


def iter_pruning_path(tree: Tree) -> Iterator[tuple[Fraction, Tree]]:
    """Yield the minimum effective alpha and pruned tree at each cost-complexity pruning step."""
    while tree["T"].feature:
        subtree_stats, alphas = {}, {}
        for path in sorted(tree, key=len, reverse=True):
            cost = tree[path].impurity / tree["T"].counts.total()
            if tree[path].feature:
                subtree_stats[path] = tuple(
                    map(sum, zip(subtree_stats[path + "L"], subtree_stats[path + "R"]))
                )
                alphas[path] = (cost - subtree_stats[path][0]) / (
                    subtree_stats[path][1] - 1
                )
            else:
                subtree_stats[path] = cost, 1
        min_alpha = min(alphas.values())
        tree = collapse_nodes(
            tree, {path for path, alpha in alphas.items() if alpha == min_alpha}
        )
        yield min_alpha, tree


def pruned(tree: Tree, alphas: Sequence[Fraction]) -> list[Tree]:
    steps = list(iter_pruning_path(tree))
    return [
        [tree, *(t for min_alpha, t in steps if alpha and min_alpha <= alpha)][-1]
        for alpha in alphas
    ]


def min_max_scale(
    train: list[dict], rows: list[dict], features: Sequence[str]
) -> list[dict]:
    mins = {c: min(row[c] for row in train) for c in features}
    ranges = {c: max(row[c] for row in train) - mins[c] or 1 for c in features}
    return [row | {c: (row[c] - mins[c]) / ranges[c] for c in features} for row in rows]


def nearest(
    queries: list[dict],
    train: list[dict],
    id_column: str,
    features: Sequence[str],
    k: int,
    metric: str = "euclidean",
) -> Iterator[list[tuple[float, dict]]]:
    """Yield each query's `k` nearest training rows and their distances, by exhaustive search."""
    ids = np.array([row[id_column] for row in train])
    columns = {c: np.array([row[c] for row in train], float) for c in features}
    for query in queries:
        total = np.zeros(len(train))
        for name, values in columns.items():
            diff = abs(query[name] - values)
            magnitude = abs(query[name]) + abs(values)
            if metric == "canberra":
                diff = diff / np.where(magnitude == 0, 1, magnitude)
            total += diff * diff if metric == "euclidean" else diff
        distances = np.sqrt(total) if metric == "euclidean" else total
        yield [(float(distances[i]), train[i]) for i in np.lexsort((ids, total))[:k]]


def binary_scores(outcomes: Sequence[tuple[int, int]]) -> tuple:
    """Return tn, fp, fn, tp, accuracy, recall and precision for (actual, predicted) pairs."""
    tn, fp, fn, tp = (outcomes.count(pair) for pair in ((0, 0), (0, 1), (1, 0), (1, 1)))
    ratios = ((tp + tn, len(outcomes)), (tp, tp + fn), (tp, tp + fp))
    return tn, fp, fn, tp, *(count / total if total else 0.0 for count, total in ratios)


def get_latest_records(
    rows: list[dict], time_column: str, id_column: str
) -> dict[int, dict]:
    """Return the latest record for each conversation."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[time_column] is not None,
            row[time_column] or 0,
            row[id_column],
        ),
    )
    return {row["conversation_id"]: row for row in sorted_rows}
