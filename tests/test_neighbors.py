"""Tests for k-NN search (checked against brute force), voting and decision grids."""

import math
import os
import random
import uuid

import pytest
from pyspark.ml.classification import LogisticRegression

from flowlens.operators import salting
from flowlens.operators.decision_grid import (
    decision_grid,
    neighbor_classifier,
    tree_classifier,
)
from flowlens.operators.neighbors import shard, votes
from flowlens.operators.neighbors.distances import CANBERRA, EUCLIDEAN, MANHATTAN
from flowlens.operators.neighbors.index import (
    IndexLimits,
    NeighborIndex,
    explode_neighbors,
    with_neighbors,
)
from flowlens.operators.splits import part
from flowlens.plans.datasets import scale_flow_features, load_stratified_split
from flowlens.plans.neighbors import APPROXIMATION
from flowlens.runtime import create_local_dataframe
from flowlens.schema import FLOW_COLUMNS
from tests import brute_force as slow
from tests.support import assert_rows_equal, to_tuples

FEATURES = ("a", "b", "c")
METRICS = {"euclidean": EUCLIDEAN, "manhattan": MANHATTAN, "canberra": CANBERRA}
SMALL_LIMITS = IndexLimits(shard_rows=100, max_cells=6, slice_rows=10)


def make_points(n_rows, seed, duplicate_fraction):
    """Generate points with long tails, tied distances, gaps lost to rounding, and duplicates."""
    rng, rows = random.Random(seed), []
    for row_id in rng.sample(range(2**62, 2**62 + 10 * n_rows), n_rows):
        candidates = [
            (rng.gauss(0, 1), rng.lognormvariate(0, 3), rng.random()),
            (rng.randrange(4), rng.randrange(-1, 3), 0),
            (rng.random() * 1e-30, rng.randrange(3), 1),
        ]
        values = (
            (0.5, 0, 0.25)
            if rng.random() < duplicate_fraction
            else rng.choice(candidates)
        )
        rows.append(
            {
                "id": row_id,
                **dict(zip(FEATURES, map(float, values))),
                "y": rng.randrange(2),
            }
        )
    return rows


def make_df(spark, rows):
    values = ([row.get(name, 0) for name in ("id", *FEATURES, "y")] for row in rows)
    return create_local_dataframe(
        spark, values, "id bigint, a double, b double, c double, y int"
    )


def assert_exact_neighbors(spark, queries, train, k, metric="euclidean", **options):
    dfs = make_df(spark, queries), make_df(spark, train)
    result = with_neighbors(*dfs, "id", FEATURES, "y", k, METRICS[metric], **options)
    expected = [
        (query["id"], rank, row["id"], distance)
        for query, nearest in zip(
            queries, slow.nearest(queries, train, "id", FEATURES, k, metric)
        )
        for rank, (distance, row) in enumerate(nearest, 1)
    ]
    assert sorted(to_tuples(explode_neighbors(result, "id"))) == sorted(expected)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(("k", "copied_share"), [(1, 0.02), (51, 1 / 3)])
def test_search_matches_brute_force_exactly(spark, metric, k, copied_share):
    assert_exact_neighbors(
        spark,
        make_points(700, 1, copied_share),
        make_points(6000, 2, copied_share),
        k,
        metric,
    )


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_search_is_exact_with_sharded_cells_and_salted_queries(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(salting, "BROADCAST_ROWS", broadcast_rows)
    assert_exact_neighbors(
        spark,
        make_points(200, 3, 1 / 3),
        make_points(1500, 4, 1 / 3),
        5,
        limits=SMALL_LIMITS,
    )


def test_approximate_search_meets_error_bound_with_small_cells(spark):
    queries = make_points(200, 3, 0)
    train = make_points(600, 4, 0)
    dfs = make_df(spark, queries), make_df(spark, train)
    result = with_neighbors(*dfs, "id", FEATURES, "y", epsilon=1.0, limits=SMALL_LIMITS)
    exact = dict(
        zip((q["id"] for q in queries), slow.nearest(queries, train, "id", FEATURES, 5))
    )
    pairs = to_tuples(explode_neighbors(result, "id"))
    assert len({(query, neighbor) for query, _, neighbor, _ in pairs}) == 5 * len(
        queries
    )
    assert all(
        distance <= 2 * exact[query][rank - 1][0] for query, rank, _, distance in pairs
    )
    assert sum(
        distance <= exact[query][-1][0] for query, *_, distance in pairs
    ) >= 0.9 * len(pairs)


def test_approximate_search_meets_recall_and_vote_bounds_across_cluster_sizes(
    spark, monkeypatch
):
    scaled_df = scale_flow_features(
        load_stratified_split(
            spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01", *FLOW_COLUMNS
        )
    )

    def search(epsilon, n_cores, slice_rows):
        monkeypatch.setattr(
            "flowlens.operators.neighbors.index.cores", lambda _: n_cores
        )
        dfs = (part(scaled_df, name).repartition(n_cores) for name in ("test", "train"))
        limits = IndexLimits(shard_rows=150, slice_rows=slice_rows)
        options = {"epsilon": epsilon, "limits": limits}
        result = with_neighbors(*dfs, "flow_id", FLOW_COLUMNS, "malware", **options)
        return sorted(to_tuples(result.select("flow_id", "neighbors.id", votes.vote())))

    exact = search(0, 4, 9_999)
    approx = search(APPROXIMATION, 2, 9_999)
    assert exact != approx == search(APPROXIMATION, 24, 40)
    n_shared = sum(
        len(set(e[1]) & set(a[1])) for e, a in zip(exact, approx, strict=True)
    )
    assert n_shared >= 0.9 * 5 * len(exact)
    assert sum(e[2] != a[2] for e, a in zip(exact, approx)) <= 0.03 * len(exact)


def test_canberra_probe_count_grows_sublinearly_with_cell_count(spark, monkeypatch):
    scaled_df = scale_flow_features(
        load_stratified_split(
            spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", *FLOW_COLUMNS
        )
    )
    queries = part(scaled_df, "test").filter("xxhash64(flow_id, 1) % 100 = 0")
    probe_counts = []

    def spy_cogroup(probes, *args):
        probe_counts.append(probes.count())
        return salting.salted_cogroup(probes, *args)

    def count_cells_and_probes(train):
        probe_counts.clear()
        options = {"metric": CANBERRA, "limits": IndexLimits(shard_rows=1000)}
        with NeighborIndex(
            train, "flow_id", FLOW_COLUMNS, "malware", 51, **options
        ) as index:
            index.search(queries)
            return index._shards.count(), sum(probe_counts[1:])

    monkeypatch.setattr(
        "flowlens.operators.neighbors.index.salted_cogroup", spy_cogroup
    )
    monkeypatch.setattr("flowlens.operators.neighbors.index.cores", lambda _: 2)
    sample_cells, sample_probes = count_cells_and_probes(
        part(scaled_df, "train").filter("xxhash64(flow_id, 1) % 8 = 0")
    )
    full_cells, full_probes = count_cells_and_probes(part(scaled_df, "train"))
    assert full_probes / sample_probes < (full_cells / sample_cells) ** 0.6


def test_shards_are_prepared_once_for_all_searches(spark, tmp_path, monkeypatch):
    def spy_cut_space(*args, cut_space=shard.cut_space):
        (tmp_path / uuid.uuid4().hex).touch()
        return cut_space(*args)

    monkeypatch.setattr(shard, "cut_space", spy_cut_space)
    with NeighborIndex(
        make_df(spark, make_points(500, 1, 0)), "id", FEATURES, "y"
    ) as index:
        for seed in range(2):
            assert index.search(make_df(spark, make_points(20, seed, 0))).collect()
        assert len(list(tmp_path.iterdir())) == index._shards.count()


@pytest.mark.parametrize(("n_queries", "n_train"), [(5, 3), (5, 1), (5, 0), (0, 5)])
def test_returns_all_training_rows_when_fewer_than_k(spark, n_queries, n_train):
    assert_exact_neighbors(
        spark, make_points(n_queries, 5, 0), make_points(n_train, 6, 0), 5
    )


def test_preserves_invalid_queries_and_rejects_invalid_training_rows(spark):
    valid_df = make_df(spark, make_points(9, 7, 0))
    invalid_df = make_df(spark, [{"a": None}, {"b": math.inf}])
    assert (
        to_tuples(with_neighbors(invalid_df, valid_df, "id", FEATURES, "y"))
        == [(0, 0, None)] * 2
    )
    with pytest.raises(ValueError, match="training row"):
        with_neighbors(valid_df, invalid_df, "id", FEATURES, "y")


def test_search_plan_has_no_nested_loop_join_or_row_wise_udf(spark, capsys):
    df = make_df(spark, make_points(100, 8, 0))
    with NeighborIndex(df, "id", FEATURES, "y") as index:
        index.search(df).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan
    assert not any(
        name in plan for name in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def found(spark):
    train = [
        {"id": n, "a": a, "y": int(a > 2)} for n, a in enumerate((0, 1, 3, 4, 10), 1)
    ]
    queries = [{"id": 1, "a": 2}, {"id": 2, "a": 1}, {"id": 3, "a": 0.4}]
    result = with_neighbors(
        make_df(spark, queries), make_df(spark, train), "id", FEATURES, "y"
    )
    return result.orderBy("id")


def test_vote_breaks_ties_by_smallest_label(found):
    assert to_tuples(found.select(*map(votes.vote, (1, 2, 3, 4, 5, 9))))[0] == (
        0,
        0,
        0,
        0,
        1,
        1,
    )


def test_weighted_vote_favors_near_and_identical_neighbors(found):
    assert to_tuples(found.select(votes.vote(), votes.vote(weighted=True))) == [
        (1, 1),
        (1, 0),
        (1, 0),
    ]


def test_probabilities_include_classes_without_votes(found):
    probabilities = votes.class_probabilities(
        found.filter("id = 1").select("neighbors"), [0, 1, 2]
    )
    assert_rows_equal(probabilities, [(0, 2, 0.4), (1, 3, 0.6), (2, 0, 0)])


@pytest.mark.parametrize(
    "make",
    [
        tree_classifier,
        lambda: neighbor_classifier("id"),
        lambda: LogisticRegression(maxIter=5),
    ],
)
def test_decision_grid_supports_any_classifier(spark, make):
    rows = [(1, 0, 7, "west"), (2, 1, 7, "east")]
    train = create_local_dataframe(
        spark, rows, "id int, y double, x double, side string"
    )
    grid = decision_grid(train, ["y", "x"], "side", make(), step=0.3)
    expected = [
        (i, j, -0.5 + i * 0.3, 6.5 + j * 0.3, "west" if i < 4 else "east")
        for i in range(7)
        for j in range(4)
    ]
    assert_rows_equal(grid, expected)


def test_decision_grid_rejects_unscaled_features(spark):
    with pytest.raises(ValueError, match="scale the features"):
        decision_grid(
            make_df(spark, [{"a": 0}, {"a": 2**32}]), FEATURES, "y", tree_classifier()
        )
