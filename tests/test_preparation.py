"""Tests for row ordering, column selection, dataset splits and feature scaling."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from flowlens import runtime
from flowlens.operators import columns, ordering, splits
from flowlens.operators.features import (
    TCP_FEATURES,
    skip_first_rows,
    materialize_feature_table,
)
from flowlens.operators.scaling import MinMax
from flowlens.plans import archive_sql
from flowlens.runtime import create_local_dataframe
from flowlens.sources.tables import read_archived_flows
from tests import brute_force as slow
from tests.support import assert_rows_equal, configured, run_sql, to_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_labelled_data(spark, n_rows):
    rng = random.Random(n_rows)
    rows = [
        {"id": 7 * n - 50, "kind": rng.choice("aaaabbC") if n else "once"}
        for n in range(n_rows)
    ]
    return rows, create_local_dataframe(
        spark, (row.values() for row in rows), "id bigint, kind string"
    )


def tag_rows_with_split(split_rows, names):
    return [
        (*row.values(), name)
        for rows, name in zip(split_rows, names, strict=True)
        for row in rows
    ]


def test_positions_and_running_totals_continue_across_partitions(spark):
    rows, df = make_labelled_data(spark, 500)
    sorted_rows = sorted((row["kind"], row["id"]) for row in rows)
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = ordering.with_positions(df.select("kind", "id"), ["kind", "id"])
        totals_df = ordering.with_running_totals(
            numbered_df, ["kind", "id"], {"total": "id"}
        )
        running_totals = accumulate(row_id for _, row_id in sorted_rows)
        assert_rows_equal(
            totals_df,
            [(*row, n, next(running_totals)) for n, row in enumerate(sorted_rows)],
        )


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_line_positions_continue_across_chunks(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(ordering, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(ordering, "RUN_LINES", 4)
    line_keys = [(file, n) for file in ("B", "a", "é") for n in range(1, 30) if n % 5]
    lines_df = create_local_dataframe(
        spark, reversed(line_keys), "source_file string, row_no bigint"
    )
    assert_rows_equal(
        ordering.with_line_positions(lines_df),
        [(*row, n) for n, row in enumerate(line_keys)],
    )


@pytest.mark.parametrize("absent", [99, 10**9])
def test_row_lookup_preserves_requested_order(spark, absent):
    result = ordering.rows_at(spark.range(100, 120), ["id"], [7, absent, 0, 7])
    assert_rows_equal(result, [(1, 7, 107), (3, 0, 100), (4, 7, 107)])


def test_head_and_tail_overlap_in_a_short_table(spark):
    expected = [(side, n, n + 5) for side in ("head", "tail") for n in range(3)]
    assert_rows_equal(ordering.head_and_tail(spark.range(5, 8), ["id"]), expected)


def test_skip_first_rows_drops_lowest_id_on_ties(spark):
    rows = [(5, "a", 1), (3, "a", 1), (4, "a", 1), (1, "a", 2), (2, "b", 9)]
    flows = create_local_dataframe(
        spark, rows, "flow_id bigint, source_file string, row_no bigint"
    )
    assert_rows_equal(skip_first_rows(flows).select("flow_id"), [(1,), (4,), (5,)])


def test_select_and_union_resolve_columns_by_name(spark):
    df = create_local_dataframe(
        spark, [(1, 2, 3)], "PortA int, `Bits/sA→B` int, `Is.Bad` int"
    )
    assert columns.get_features_and_label(df) == (["PortA", "Bits/sA→B"], "Is.Bad")
    assert to_tuples(columns.select_features(df, ["Is.Bad", "unknown", "PortA"])) == [
        (1, 3)
    ]
    other_df = create_local_dataframe(spark, [(8, 9)] * 2, "extra int, PortA int")
    assert_rows_equal(
        columns.union_all([df.select("PortA"), other_df]), [(1, None), (9, 8), (9, 8)]
    )


@pytest.fixture(params=["one pass", "narrowing", "missed window"])
def key_search(request, monkeypatch):
    """Force small tables through the large-table code path and the missed-window fallback."""
    if request.param != "one pass":
        monkeypatch.setattr(splits, "WINDOW_PREFIXES", 16)
    if request.param == "missed window":
        monkeypatch.setattr(splits, "WINDOW_SIGMAS", 0)


@pytest.mark.usefixtures("key_search")
def test_splits_match_full_sort(spark):
    rows, df = make_labelled_data(spark, 3001)
    df = df.repartition(5)
    two_way = ("train", "test")
    three_way = ("train", "valid", "test")
    assert_rows_equal(
        splits.holdout_split(df, "id", seed=3),
        tag_rows_with_split(slow.split_holdout(rows, "id", 3), two_way),
    )
    assert_rows_equal(
        splits.stratified_split(df, "id", "kind"),
        tag_rows_with_split(slow.split_stratified(rows, "id", "kind"), two_way),
    )
    assert_rows_equal(
        splits.three_way_split(df, "id", "kind"),
        tag_rows_with_split(slow.split_three_way(rows, "id", "kind"), three_way),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 7])
def test_small_table_splits_match_brute_force(spark, n_rows):
    rows, df = make_labelled_data(spark, n_rows)
    assert_rows_equal(
        splits.holdout_split(df, "id"),
        tag_rows_with_split(slow.split_holdout(rows, "id"), ("train", "test")),
    )
    expected = tag_rows_with_split(
        slow.split_three_way(rows, "id", "kind"), ("train", "valid", "test")
    )
    assert_rows_equal(splits.three_way_split(df, "id", "kind"), expected)


def test_split_sizes_are_exact_without_seed(spark):
    split_df = splits.three_way_split(
        make_labelled_data(spark, 100)[1], "id", "kind", seed=None
    )
    assert Counter(row[-1] for row in to_tuples(split_df)) == {
        "train": 69,
        "valid": 16,
        "test": 15,
    }


def test_splits_reject_invalid_size_and_null_labels(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.holdout_split(spark.range(5), "id", test_size=1)
    with pytest.raises(ValueError, match="null"):
        splits.stratified_split(
            spark.range(5).selectExpr("id", "nullif(id, 2) AS y"), "id", "y"
        )


@pytest.mark.parametrize("top_k_positions", [5, 1000])
@pytest.mark.parametrize("n", [60, 300])
def test_sample_is_prefix_of_shuffled_order(spark, monkeypatch, top_k_positions, n):
    monkeypatch.setattr(splits, "TOP_K_POSITIONS", top_k_positions)
    rows, df = make_labelled_data(spark, 200)
    expected = [
        (*row.values(), rank)
        for rank, row in enumerate(slow.shuffle_rows(rows, "id", 0)[:n], 1)
    ]
    assert_rows_equal(splits.sample_exactly(df, "id", n), expected)


def test_scaling_does_not_clip_and_uses_unit_range_for_constant_features(spark):
    scaler = MinMax.fit(
        create_local_dataframe(spark, [(1, 5), (3, 5)], "a int, b int"), ["a", "b"]
    )
    assert to_tuples(
        scaler.scale(create_local_dataframe(spark, [(5, 7)], "a int, b int"))
    ) == [(2.0, 2.0)]


def test_feature_table_matches_sql_without_small_input_optimizations(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", 0)
    expected = run_sql(archive_sql.TCP_FEATURES, awkward_dir)
    features_df = materialize_feature_table(
        read_archived_flows(spark, awkward_dir), TCP_FEATURES, expected.column_names
    )
    assert_rows_equal(features_df, to_tuples(expected))
