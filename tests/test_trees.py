"""Tests for tree training, prediction and pruning, with low limits to cover every code path."""

import math
import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from flowlens.operators.trees import growth, search, subtrees, waves
from flowlens.operators.trees.binning import compute_bin_edges
from flowlens.operators.trees.blocks import TrainingChunk
from flowlens.operators.trees.gini import exact_impurity, impurity_lower_bound
from flowlens.operators.trees.growth import GrowthLimits, fit_tree, fit_trees
from flowlens.operators.trees.model import RoutingLimits, TreeModel
from flowlens.operators.trees.nodes import StoppingCriteria
from flowlens.runtime import create_local_dataframe
from tests import brute_force as slow
from tests.support import assert_rows_equal, to_tuples

FEATURES = ("a", "b", "c")
SMALL_LIMITS = GrowthLimits(
    task_rows=60, exact_rows=8, first_cells=4, wave_levels=2, wave_roots=3
)


def make_noisy_rows(n_rows, classes, seed=0):
    rng, rows = random.Random(seed), []
    for row_id in range(n_rows):
        a = rng.gauss(0, 1)
        b = float(rng.randrange(4))
        c = math.exp(rng.uniform(-30, 30))
        signal = int(4 * a + 3 * b) // 3 + (c > 1)
        y = (
            rng.choice(classes)
            if rng.random() < 0.2
            else classes[signal % len(classes)]
        )
        rows.append({"id": row_id, "a": a, "b": b, "c": c, "y": y})
    return rows


def make_df(spark, rows):
    label_type = "string" if rows and isinstance(rows[0]["y"], str) else "int"
    values = ([row.get(name, 0) for name in ("id", *FEATURES, "y")] for row in rows)
    return create_local_dataframe(
        spark, values, f"id bigint, a double, b double, c double, y {label_type}"
    )


def assert_tree_matches(model, expected_tree):
    actual_tree = {
        node: slow.Node(dict(counts), feature, threshold)
        for node, counts, feature, threshold in to_tuples(
            model.nodes.select("node", "class_counts", "feature", "threshold")
        )
    }
    assert actual_tree == expected_tree
    assert model.nodes.count() == len(expected_tree) <= model.max_nodes


@pytest.fixture(scope="module")
def grown(spark):
    rows = make_noisy_rows(400, ["é", "Z", "a'b"])
    return (
        rows,
        fit_tree(make_df(spark, rows), FEATURES, "y"),
        slow.grow(rows, FEATURES, "y"),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 3)] * 4, st.sampled_from([1, 1, 1, 9])), min_size=1
    ),
    st.sampled_from([0, subtrees.CLOSE_MEANS_EQUAL]),
)
def test_grow_subtrees_matches_brute_force(samples, close_means_equal):
    rows = [
        dict(zip((*FEATURES, "y"), row))
        for *row, weight in samples
        for _ in range(weight)
    ]
    *x, y, weights = np.array(samples).T
    chunk = TrainingChunk(
        np.array(x, float),
        y,
        np.arange(len(y)),
        np.zeros_like(y),
        weights.astype(float),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(subtrees, "CLOSE_MEANS_EQUAL", close_means_equal)
        nodes = subtrees.grow_subtrees(
            chunk, np.array([0]), np.array(["T"], object), StoppingCriteria()
        )
    splits = zip(nodes.path, nodes.axis, nodes.threshold, strict=True)
    actual = {
        path: (FEATURES[axis], t) if axis >= 0 else (None, None)
        for path, axis, t in splits
    }
    assert actual == {
        p: (n.feature, n.threshold) for p, n in slow.grow(rows, FEATURES, "y").items()
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(1, 4), st.integers(0, 50)),
        min_size=1,
        max_size=3,
    )
)
def test_impurity_lower_bound_holds_for_every_split_within_bin(counts):
    below, inside, above = np.array(counts).T
    left_counts = map(np.array, product(*(range(n + 1) for n in inside)))
    min_impurity = min(
        exact_impurity(below + left) + exact_impurity(above + inside - left)
        for left in left_counts
    )
    assert (
        impurity_lower_bound(below[None], inside[None], above[None])[0]
        <= min_impurity + 1e-9
    )


def test_default_limits_produce_exact_tree(grown):
    assert_tree_matches(*grown[1:])


def test_multi_round_training_with_split_refinement_matches_brute_force(spark):
    rows = make_noisy_rows(300, [0, 1])
    train_conditions = [col("id") % 3 != 0, lit(False), col("id") % 3 != 1]
    model = fit_trees(
        make_df(spark, rows), FEATURES, "y", train_conditions, limits=SMALL_LIMITS
    )
    assert_tree_matches(
        model.tree(0), slow.grow([r for r in rows if r["id"] % 3 != 0], FEATURES, "y")
    )
    assert_tree_matches(model.tree(1), {})
    assert_tree_matches(
        model.tree(2), slow.grow([r for r in rows if r["id"] % 3 != 1], FEATURES, "y")
    )
    assert set(
        to_tuples(model.predict(make_df(spark, rows), lit(1)).select("leaf"))
    ) == {(None,)}


def test_many_classes_with_deferred_spans_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_COUNTS", 400)
    rows = make_noisy_rows(500, list(range(70)))
    model = fit_tree(
        make_df(spark, rows), FEATURES, "y", max_depth=2, limits=SMALL_LIMITS
    )
    assert_tree_matches(model, slow.grow(rows, FEATURES, "y", max_depth=2))


@pytest.fixture
def passes(monkeypatch):
    """Record the spans searched in each pass over the training data."""
    spans_per_pass = []
    original_look_into = search.SplitSearch.look_into

    def record_pass(self, blocks, upper, spans):
        spans_per_pass.append(spans)
        return original_look_into(self, blocks, upper, spans)

    monkeypatch.setattr(search.SplitSearch, "look_into", record_pass)
    return spans_per_pass


def test_resolved_node_is_expanded_without_waiting_for_sibling(spark, passes):
    limits = GrowthLimits(task_rows=20, exact_rows=2, first_cells=4)
    fit_tree(
        make_df(spark, make_noisy_rows(600, [0, 1, 2])),
        FEATURES,
        "y",
        max_depth=4,
        limits=limits,
    )
    assert any(len({span.n_stored is None for span in spans}) == 2 for spans in passes)


@pytest.mark.parametrize(
    ("limits", "n_cores", "partitions"),
    [(growth.DEFAULT_LIMITS, 16, 1), (SMALL_LIMITS, 2, 5)],
)
def test_binned_tree_is_independent_of_limits_and_parallelism(
    spark, monkeypatch, passes, limits, n_cores, partitions
):
    for module in (growth, waves):
        monkeypatch.setattr(module, "cores", lambda _: n_cores)
    rows = make_noisy_rows(900, [0, 1])
    df = make_df(spark, rows).repartition(partitions)
    edges = compute_bin_edges(df, "id", FEATURES, 8)
    assert all(
        map(
            np.array_equal,
            edges,
            compute_bin_edges(make_df(spark, rows[::-1]), "id", FEATURES, 8),
        )
    )
    assert [len(feature_edges) for feature_edges in edges] == [7, 3, 7]

    edges_by_feature = dict(zip(FEATURES, edges, strict=True))
    binned_rows = [
        row
        | {
            c: float(np.searchsorted(edges_by_feature[c], row[c]))
            for c in edges_by_feature
        }
        for row in rows
    ]
    full_tree = slow.grow(binned_rows, FEATURES, "y", max_depth=6)
    nearly_pure = {
        p for p, n in full_tree.items() if n.counts.total() - n.counts[n.prediction] < 4
    }
    expected = {
        path: (
            replace(n, threshold=edges_by_feature[n.feature][int(n.threshold)])
            if n.feature
            else n
        )
        for path, n in slow.collapse_nodes(full_tree, nearly_pure).items()
    }
    model = fit_tree(df, FEATURES, "y", 6, edges, min_errors=4, limits=limits)
    assert_tree_matches(model, expected)
    assert all(span.n_stored is None for spans in passes for span in spans)
    leaf_counts = [
        (path, n.counts.total()) for path, n in expected.items() if not n.feature
    ]
    assert_rows_equal(model.predict(df).groupBy("leaf").count(), leaf_counts)


def test_duplicate_group_exceeding_task_limit_becomes_single_leaf(spark):
    duplicates = [
        {"a": 9.0, "b": 1.0, "c": 1.0, "y": i % 9 // 8 + 2} for i in range(200)
    ]
    rows = make_noisy_rows(50, [0, 1]) + duplicates
    assert_tree_matches(
        fit_tree(make_df(spark, rows), FEATURES, "y", limits=SMALL_LIMITS),
        slow.grow(rows, FEATURES, "y"),
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)],
        [(-0.0, 0, 0), (0.0, 0, 1)],
        [
            (1 + 2**-52, 0, 0),
            (1 + 2**-51, 0, 1),
            (1.6e308, 0, 0),
            (1.7e308, 0, 1),
            (-1e308, 0, 1),
        ],
        [(5, 5, 1)],
        [],
    ],
    ids=[
        "no gain at the root",
        "signed zeros",
        "extreme doubles",
        "one row",
        "no rows",
    ],
)
def test_corner_cases(spark, points):
    rows = [{"a": a, "b": b, "c": 0, "y": y} for a, b, y in points]
    model = fit_tree(make_df(spark, rows), FEATURES, "y")
    tree = slow.grow(rows, FEATURES, "y")
    assert_tree_matches(model, tree)
    assert_rows_equal(
        model.predict(make_df(spark, rows)).select("leaf"),
        [(slow.find_leaf(tree, r),) for r in rows],
    )


def test_invalid_training_values_are_rejected(spark):
    with pytest.raises(PythonException, match="cannot learn"):
        fit_tree(
            make_df(spark, [{"a": None, "y": 0}, {"a": 1.0, "y": 1}]), FEATURES, "y"
        )


@pytest.mark.parametrize(
    "limits",
    [
        RoutingLimits(expression_nodes=1000),
        RoutingLimits(expression_nodes=0),
        RoutingLimits(broadcast_nodes=8, band_levels=5, slice_rows=25),
    ],
    ids=["expression", "broadcast", "bands"],
)
def test_all_routing_strategies_assign_same_leaves(spark, grown, limits):
    _, model, tree = grown
    rows = make_noisy_rows(300, ["Z"], seed=1)
    invalid_rows = [
        {"id": -1, "c": value, "y": "Z"} for value in (None, math.nan, math.inf)
    ]
    scored_df = model.predict(make_df(spark, rows + invalid_rows), limits=limits)
    expected = [
        (row["id"], slow.find_leaf(tree, row), slow.predict(tree, row)) for row in rows
    ]
    assert_rows_equal(
        scored_df.select("id", "leaf", "prediction"), expected + [(-1, None, None)] * 3
    )


def test_save_and_load_round_trip(spark, grown, tmp_path):
    rows, model, tree = grown
    model.save(str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert (loaded.features, loaded.classes) == (FEATURES, ("Z", "a'b", "é"))
    assert_tree_matches(loaded, tree)
    assert_rows_equal(
        loaded.predict(make_df(spark, rows)),
        to_tuples(model.predict(make_df(spark, rows))),
    )
